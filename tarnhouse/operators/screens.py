"""Bloom filters for pruning rows before a shuffle.

A filter matches every row whose key it contains, plus a few false positives. Rows with the same
key either all match or none do. Matching rows go on to the exact join or aggregation, so the
filter never affects results. Its size is capped at 16 MB: beyond about 20 million keys the false
positive rate rises, until all rows are shuffled as they would be without it.

Building a filter runs a job and applying it reads the input again, so the input must be
deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.columns import evaluate_once

Key = Sequence[Column | str]

# The low bits of a key's digest select a 64-bit word; the rest select three bits within that word.
_WORD_BITS = 21
_DIGEST_BITS = _WORD_BITS + 3 * 6
_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {start}) & 63))"
    for start in range(_WORD_BITS, _DIGEST_BITS, 6)
)
_MIN_WORDS, _MAX_WORDS = 2**10, 2**_WORD_BITS
_KEYS_PER_WORD = 2


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A null-safe Bloom filter, applicable to any DataFrame with the key types it was built from."""

    key: Key
    # A single row holding the bit array as 64-bit words, or None if there are no keys.
    words: DataFrame | None = None
    size: int = 0

    def split(
        self, df: DataFrame, force_match: Column | bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows matching the filter or the non-null `force_match`, and all other rows."""
        is_match = F.lit(force_match)
        if self.words is not None:
            df = df.withColumn("_digest", evaluate_once(_digest(self.key)))
            unset_bits = F.bitwise_not(
                F.get(self.words.scalar(), _word_index(self.size))
            )
            is_match |= unset_bits.bitwiseAND(F.expr(_MASK)).eqNullSafe(0)
        return df.filter(is_match).drop("_digest"), df.filter(~is_match).drop("_digest")

    def caught(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]


def build_key_filter(df: DataFrame, key: Key) -> BloomFilter:
    """Build a Bloom filter of all keys in `df`."""
    return _build_bloom_filter(df.select(_digest(key).alias("_digest")), key)


def build_duplicate_filter(df: DataFrame, key: Key) -> BloomFilter:
    """Build a Bloom filter of duplicate keys, shuffling only short key digests."""
    counts = df.groupBy(_digest(key).alias("_digest")).count()
    return _build_bloom_filter(counts.filter("count > 1"), key)


def build_conflict_filter(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> BloomFilter:
    """Build a Bloom filter of `incoming` keys that are duplicated or already in `existing`."""
    candidates = build_key_filter(incoming, key).caught(existing)
    return build_duplicate_filter(
        incoming.select(*key).union(candidates.select(*key)), key
    )


def _digest(key: Key) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - _DIGEST_BITS)


def _word_index(size: int) -> Column:
    return F.expr(f"int(_digest & {size - 1})")


def _build_bloom_filter(digests: DataFrame, key: Key) -> BloomFilter:
    """Build a maximum-size filter, then fold it to fit the key count estimated from its occupancy."""
    by_word = digests.groupBy(_word_index(_MAX_WORDS).alias("word_no"))
    occupied = by_word.agg(F.expr(f"bit_or({_MASK}) as bits")).toArrow()
    if not occupied.num_rows:
        return BloomFilter(key)
    key_count = -_MAX_WORDS * math.log1p(-occupied.num_rows / (_MAX_WORDS + 1))
    size = min(
        2 ** math.ceil(math.log2(max(key_count / _KEYS_PER_WORD, _MIN_WORDS))),
        _MAX_WORDS,
    )
    words = np.zeros(size, np.int64)
    np.bitwise_or.at(
        words, occupied["word_no"].to_numpy() % size, occupied["bits"].to_numpy()
    )
    words_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
    return BloomFilter(key, digests.sparkSession.createDataFrame(words_table), size)
