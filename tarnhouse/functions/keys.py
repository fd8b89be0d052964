"""Deterministic keys and hashes derived from column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimits the parts of a surrogate key; changing it would change every published key.
KEY_SEPARATOR = "||"
_LONG_TEXT_BYTES = 256


def surrogate_key(*parts: Column | str) -> Column:
    """Build a Silver or Gold surrogate key: the hex MD5 of the parts concatenated as strings.

    Null parts are skipped, so wrap nullable columns in `null_to_empty`. Timestamps are formatted
    as `YYYY-MM-DD hh:mm:ss` plus any fractional seconds without trailing zeros.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *map(_cast_to_string, parts)))


def compute_record_hash(*parts: Column | str) -> Column:
    """Compute a `record_hash` for adapters, JSON-encoding parts to avoid delimiter collisions."""
    return F.sha2(F.to_json(F.array(*map(_cast_to_string, parts))), 256)


def fingerprint(column_name: str) -> Column:
    """Build a comparison key for a string, using the SHA-256 of long values to cut shuffle size."""
    is_long = F.octet_length(column_name) > _LONG_TEXT_BYTES
    return F.when(is_long, F.concat(F.lit("#"), F.sha2(column_name, 256))).otherwise(
        F.concat(F.lit("="), column_name)
    )


def null_to_empty(column_name: str) -> Column:
    return F.coalesce(F.col(column_name), F.lit(""))


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys to a deterministic, zero-based bucket number."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def _cast_to_string(part: Column | str) -> Column:
    return (F.col(part) if isinstance(part, str) else part).cast("string")
