"""Transform raw Bronze records into Silver quotes: type casting, validation and deduplication."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from quotelake.functions.evaluation import with_pushdown_barrier
from quotelake.functions.parsing import parse_date, parse_number, parse_whole_number
from quotelake.schemas import QUOTE_KEY, QUOTE_JSON_KEYS, RANGE_COLUMNS

# Rules a typed record must pass to be loaded into Silver. A null fails its rule; an empty symbol passes.
QUALITY_RULES = {
    "symbol": "symbol IS NOT NULL",
    "date": "date IS NOT NULL",
    "price": "price > 0",
    "volume": "volume >= 0",
}

# Later files override earlier ones. Price and volume only break ties within a file, so that
# deduplication never depends on row order.
DELIVERY_PRECEDENCE = ("source_file", "price", "volume")

_RAW_TEXT_COLUMNS = ("raw_date", *QUOTE_JSON_KEYS)


def with_typed_fields(records: DataFrame, keep_range: bool = False) -> DataFrame:
    """Add ``date``, ``price`` (the close) and ``volume``, null where the raw text does not parse.

    With ``keep_range``, add ``open``, ``high`` and ``low`` as well.
    """
    range_columns = {
        name: parse_number(col(f"raw_{name}")) for name in RANGE_COLUMNS if keep_range
    }
    return with_pushdown_barrier(
        records,
        date=parse_date(col("raw_date")),
        price=parse_number(col("raw_close")),
        volume=parse_whole_number(col("raw_volume")),
        **range_columns,
    )


def standardize(records: DataFrame, keep_range: bool = False) -> DataFrame:
    """Replace the raw text columns with typed fields. No rows are dropped."""
    return with_typed_fields(records, keep_range).drop(*_RAW_TEXT_COLUMNS)


def to_ohlcv(records: DataFrame) -> DataFrame:
    """Convert every record to typed open, high, low, close and volume, without rounding or validation."""
    typed_records = standardize(records, keep_range=True)
    return typed_records.select(
        "source_file", *QUOTE_KEY, *RANGE_COLUMNS, col("price").alias("close"), "volume"
    )


def is_valid() -> Column:
    """Return a predicate that is true if a typed record passes every quality rule, and false or null otherwise."""
    return reduce(operator.and_, map(expr, QUALITY_RULES.values()))


def filter_valid_quotes(records: DataFrame, keep_range: bool = False) -> DataFrame:
    """Return the typed records that pass every quality rule, including duplicates."""
    return standardize(records, keep_range).filter(is_valid())


def clean_records(records: DataFrame) -> DataFrame:
    """Return each file's distinct valid quotes, ignoring differences in formatting, open, high or low."""
    return (
        filter_valid_quotes(records)
        .select("source_file", *QUOTE_KEY, "price", "volume")
        .distinct()
    )


def deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str] = QUOTE_KEY,
    precedence: Sequence[str] = DELIVERY_PRECEDENCE,
) -> DataFrame:
    """Keep the greatest row per key by ``precedence``, breaking ties on the other columns. Nulls rank lowest.

    Uses an aggregate instead of a window to handle skew: partial aggregation runs before the shuffle,
    so each task shuffles one row per key, no matter how many duplicates it has.
    """
    sort_columns = [
        *precedence,
        *(name for name in df.columns if name not in {*key, *precedence}),
    ]
    deduplicated = df.groupBy(*key).agg(F.max(struct(*sort_columns)).alias("best"))
    return deduplicated.select(*key, "best.*").select(*df.columns)


def get_latest_quotes(records: DataFrame) -> DataFrame:
    """Return the latest valid quote per symbol and date. An invalid correction never overrides a valid quote."""
    return deduplicate_by_key(filter_valid_quotes(records))


def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the highest-precedence incoming quote per key into ``stored``, even if its source file is older.

    Columns missing from either side are filled with nulls, which allows schema evolution in Silver.
    """
    combined = stored.withColumn("incoming", lit(False)).unionByName(
        incoming.withColumn("incoming", lit(True)), allowMissingColumns=True
    )
    return deduplicate_by_key(
        combined, precedence=("incoming", *DELIVERY_PRECEDENCE)
    ).drop("incoming")


def keep_best(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge like :func:`upsert`, but keep a stored quote whose ``source_file`` sorts later.

    A stored quote with no source file is always replaced. The merge is idempotent and
    order-independent, as streaming requires.
    """
    return deduplicate_by_key(stored.unionByName(incoming, allowMissingColumns=True))


def build_change_feed(stored: DataFrame, latest_quotes: DataFrame) -> DataFrame:
    """Classify each key in ``latest_quotes`` as ``insert``, ``update`` or ``same`` relative to ``stored``."""
    old = stored.select(
        *QUOTE_KEY, col("price").alias("old_price"), col("volume").alias("old_volume")
    )
    new = latest_quotes.select(
        *QUOTE_KEY, col("price").alias("new_price"), col("volume").alias("new_volume")
    )
    change_type = (
        when(isnull("old_price"), "insert")
        .when(expr("old_price = new_price AND old_volume = new_volume"), "same")
        .otherwise("update")
    )
    return new.join(old, list(QUOTE_KEY), "left").select(
        *QUOTE_KEY,
        change_type.alias("change_type"),
        "old_price",
        "new_price",
        "old_volume",
        "new_volume",
    )


def build_retraction_log(retracted: DataFrame, replacements: DataFrame) -> DataFrame:
    """Pair each retracted quote with its replacement: ``restored`` if one exists, even if equal, else ``removed``."""
    column_suffixes = {"price": "price", "volume": "volume", "source_file": "file"}
    old, new = (
        df.select(
            *QUOTE_KEY,
            *(
                col(name).alias(f"{prefix}_{suffix}")
                for name, suffix in column_suffixes.items()
            ),
        )
        for prefix, df in (("old", retracted), ("new", replacements))
    )
    action = when(isnull("new_file"), "removed").otherwise("restored").alias("action")
    changes = old.join(new, list(QUOTE_KEY), "left")
    return changes.select(*QUOTE_KEY, action, *changes.drop(*QUOTE_KEY).columns)
