"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_arrow_table, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "word",
    "bits",
    "spans",
    "score",
    "size",
    "count",
    "hash",
    "group",
    "start",
    "toxic",
    "shard",
    "Spans_",
)

_SYLLABLES = [consonant + vowel for consonant in "bdklmnrstv" for vowel in "aeioué"]


def words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(seed: int, num_words: int) -> str:
    """Generate a text of ``num_words`` synthetic words, split into eleven-word sentences."""
    tokens = words(seed, num_words)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )


# Null, empty and whitespace-only texts, special characters, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "x",
    "ÀB İ ß 😀\x00 ΑΣ",
    "7" * 70_000,
    prose(1, 30_000),
    "a\n\na\n a\nb\na",
]


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with sequential IDs starting at 0 and a fixed language and source."""
    return [
        (doc_id, text, "en", "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame from :func:`make_document_rows` with at most three partitions."""
    return table(spark, make_document_rows(texts), SCHEMAS["documents"]).coalesce(3)


def make_edge_case_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Like :func:`documents`, but add a duplicate last row, a row with a null ID and columns with conflicting names."""
    rows = make_document_rows(texts)
    docs_df = table(
        spark,
        [*rows, rows[-1], (None, texts[-1], None, None, None)],
        SCHEMAS["documents"],
    ).coalesce(3)
    return docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def write_corpus(corpus_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_arrow(corpus_dir: str, table_name: str) -> pa.Table:
    """Read a corpus table as an Arrow table."""
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet")


def run_sql(
    query: str, corpus_dir: str, extra_tables: Mapping[str, pa.Table] | None = None
) -> pa.Table:
    """Run a DuckDB query against the corpus tables and any extra tables."""
    with duckdb.connect() as conn:
        for name, arrow_table in {
            **{name: read_arrow(corpus_dir, name) for name in SCHEMAS},
            **(extra_tables or {}),
        }.items():
            conn.register(name, arrow_table)
        return conn.sql(query).to_arrow_table()
