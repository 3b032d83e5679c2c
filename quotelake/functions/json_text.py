"""Strict JSON parsing that rejects partial results."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_json, lit, map_keys, size, when

from quotelake.functions.evaluation import evaluate_once

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_END_SENTINEL = "quotelake:end-of-document"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type`` (DDL); return null unless it is exactly one well-formed JSON value of that type.

    ``from_json`` alone returns partial results for a truncated document and ignores trailing content
    after the first value. To detect both, the text is wrapped in an envelope that ends with a sentinel
    key, which the parser only reaches without an error if the text is exactly one value.
    """
    envelope = concat(
        lit('{"envelope":{"values":['), text, lit(f'],"{_END_SENTINEL}":[]}}}}')
    )
    parsed = from_json(
        envelope,
        f"envelope map<string, array<{data_type}>>, corrupt string",
        _STANDARD_JSON,
    )

    def extract_single_value(document: Column) -> Column:
        members = document["envelope"]
        values = members["values"]
        has_expected_keys = map_keys(members) == lit(["values", _END_SENTINEL])
        return when(
            document["corrupt"].isNull() & has_expected_keys & (size(values) == 1),
            values[0],
        )

    return evaluate_once(parsed, extract_single_value)
