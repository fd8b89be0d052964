"""Strictly typed JSON parsing built on Spark's VARIANT type.

`from_json` coerces `"5"` and `5` to the same value and partially parses truncated input. Feeds
must be validated as received, so these helpers preserve JSON types and return null for
malformed input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import evaluate_once
from tarnhouse.functions.numeric import parse_number

JSON_OBJECT = "map<string, variant>"
JSON_ARRAY = "array<variant>"


def with_parsed_json(
    df: DataFrame, output_col: str, input_col: str, dtype: str = "variant"
) -> DataFrame:
    """Parse `input_col` into `output_col`; null unless it is exactly one JSON value of `dtype`.

    For duplicate object keys, the last value is used. Spark only supports this through a session
    config, which this function enables.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    parsed as `[input,sentinel]`, where the sentinel is a hash of the input. The second element
    matches the sentinel only if there is no trailing content.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(input_col)
    wrapped_json = F.concat(
        F.lit("["), input_col, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    sentinel_matches = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = F.when(sentinel_matches, F.try_variant_get(output_col, "$[0]", dtype))
    parsed_df = df.withColumn(output_col, evaluate_once(F.try_parse_json(wrapped_json)))
    return parsed_df.withColumn(output_col, evaluate_once(value))


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, null, object or array."""
    json_type_by_prefix = F.expr(
        """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
               'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"""
    )
    return json_type_by_prefix[F.schema_of_variant(value).substr(1, 3)]


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_number_or_numeric_text(value: Column) -> Column:
    return F.coalesce(as_number(value), parse_number(as_string(value)))
