"""Corpus-wide removal of near-duplicate lines using MinHash LSH.

1. Compute a MinHash signature of each line's character shingles and split it into bands.
2. Shuffle the band keys to shards as packed arrays. Each shard reports the keys shared by multiple
   lines and the lines that occur more than once.
3. Fetch only those candidate lines and co-locate the ones connected by keys. `linking` verifies
   their exact Jaccard similarity in bounded blocks and merges matches into connected components.
4. Keep the first occurrence in each component and reassemble the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import arrays, minhash
from tarnhouse.llm.corpus import has_word, select_key_and_text, load
from tarnhouse.llm.linking import Block, Matcher, link_components, roots_of
from tarnhouse.llm.steps import hint_shuffle_hash, store, materialize_result
from tarnhouse.operators.joins import join_null_safe

_BLOCK_CHARS = 1_000_000
_SHARD_KEYS = 500_000
_BITMAP_BITS = 12


def dedup_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    bands: int = 24,
    band_rows: int = 8,
    block_lines: int = 1024,
) -> DataFrame:
    """Remove near-duplicate lines across all documents.

    Returns `doc_id`, `n_lines`, `n_removed_lines`, `removed_lines` (zero-based line numbers) and
    the deduplicated `text` for each row.

    Text is split on line feeds. Each line is represented by its set of `shingle_size`-character
    shingles, or by the whole line if it is shorter. Two lines match if their Jaccard similarity is
    at least `threshold`. Each connected component keeps its first line, ordered by id and then line
    number. There are no false positives. A match with similarity s is found with probability
    1 - (1 - s**band_rows)**bands: by default 0.988 at 0.8 and 0.9995 at 0.85. Identical lines
    always match.

    Blank lines are kept but not counted. Null text is treated as empty, and null ids sort last.
    Rows with the same id and text count as one document, and each receives its result. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = select_key_and_text(documents)
    matcher = _jaccard_matcher(
        Fraction(threshold).limit_denominator(10_000), shingle_size
    )

    def find_duplicate_lines() -> DataFrame:
        lines = texts.select(
            "document", F.posexplode(_split_lines()).alias("number", "text")
        )
        lines = lines.filter(has_word(F.col("text"))).withColumn(
            "tag", _line_routing_hash()
        )
        num_shards = _count_lines(texts) * bands // _SHARD_KEYS + 1
        candidates = store(
            _find_shared_keys(
                _build_band_postings(lines, shingle_size, bands, band_rows, num_shards)
            )
        )
        occurrences = store(_find_candidate_occurrences(lines, candidates))
        items = store(_build_candidate_items(occurrences, candidates, block_lines))
        return _find_duplicate_occurrences(
            occurrences, link_components(items, matcher, keys_stay_home=True)
        )

    removed_indices = F.coalesce("numbers", F.array().cast("array<int>"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return (
        texts.join(
            hint_shuffle_hash(
                materialize_result(documents.sparkSession, find_duplicate_lines)
            ),
            "document",
            "left",
        )
        .withColumn("lines", _split_lines())
        .select(
            F.col("document.doc_id").alias("doc_id"),
            F.size(F.filter("lines", has_word)).cast("long").alias("n_lines"),
            F.size(removed_indices).cast("long").alias("n_removed_lines"),
            removed_indices.alias("removed_lines"),
            F.when(F.isnull("numbers"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
        )
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier lines in the corpus removed."""
    return dedup_lines(load(spark, data_dir, "documents"))


def _split_lines() -> Column:
    return F.split("text", "\n")


def _count_lines(texts: DataFrame) -> int:
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    return texts.agg(F.sum(newline_count + 1)).first()[0] or 0


def _line_routing_hash() -> Column:
    """Hash a line to its `tag`. Unlike the digest, it is only for routing, so collisions are harmless."""
    return F.xxhash64("text")


def _build_band_postings(
    lines: DataFrame, shingle_size: int, bands: int, band_rows: int, num_shards: int
) -> DataFrame:
    """Build packed (key, line hash) postings for each `shard`.

    Each line is indexed by its own hash as well as its band keys. Two postings under that hash
    indicate an exact duplicate.
    """

    def compute_band_keys(chunk: pa.RecordBatch) -> np.ndarray:
        shingles = minhash.character_shingles(chunk["text"], shingle_size)
        return minhash.band_keys(
            minhash.compute_signatures(*shingles, bands * band_rows), bands
        ).T

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            line_hashes, first_indices, _, counts = np.unique_all(
                batch["tag"].to_numpy()
            )
            exact_keys = np.repeat(line_hashes, np.minimum(counts, 2))
            # This chunk size keeps the signature computation in the CPU cache.
            chunks = arrays.chunk_text_batches([batch.take(first_indices)], 1 << 16)
            keys = np.concatenate(list(map(compute_band_keys, chunks))).ravel()
            yield _shard_postings(
                np.append(keys, exact_keys),
                np.append(line_hashes.repeat(bands), exact_keys),
                num_shards,
            )

    return lines.select("tag", "text").mapInArrow(
        emit_postings, "shard bigint, postings binary"
    )


def _shard_postings(
    keys: np.ndarray, line_hashes: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Partition a batch's postings into shards, salting repeated keys to limit skew.

    A key's primary shard gets one unsalted posting per batch, however frequent the key is. Postings
    that share a key within the batch are already known to collide, so they are sent together to a
    salted shard that varies by batch.
    """
    key_order = np.argsort(keys)
    is_run_start = arrays.run_start_mask(keys[key_order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    salts = np.repeat(
        [0, line_hashes[0] % num_shards], [is_run_start.sum(), is_shared.sum()]
    )
    posting_indices = np.append(key_order[is_run_start], key_order[is_shared])
    shard_ids = ((keys[posting_indices] >> 16) + salts) % num_shards
    shard_order = np.argsort(
        shard_ids.astype(np.min_scalar_type(num_shards)), kind="stable"
    )
    starts = np.flatnonzero(arrays.run_start_mask(shard_ids[shard_order]))
    postings = np.stack([keys, line_hashes], 1).take(posting_indices[shard_order], 0)
    packed = arrays.to_binary_array(
        postings.ravel(), 2 * np.append(starts, len(shard_order))
    )
    return pa.record_batch(
        [shard_ids[shard_order[starts]], packed], ["shard", "postings"]
    )


def _find_shared_keys(postings: DataFrame) -> DataFrame:
    """Return each line hash (`tag`) that is duplicated or shares band `keys` with another line.

    `leaders` holds the minimum line hash for each key.
    """

    def find_collisions(shard: pa.Table) -> pa.Table:
        pairs = arrays.from_binary(shard["postings"].combine_chunks(), np.int64)[
            0
        ].reshape(-1, 2)
        keys, line_hashes = pairs.take(np.argsort(pairs[:, 0]), 0).T
        is_run_start = arrays.run_start_mask(keys)
        is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
        keys = keys[is_repeated]
        line_hashes = line_hashes[is_repeated]
        starts = np.flatnonzero(is_run_start[is_repeated])
        sizes = np.diff(starts, append=len(keys))
        min_line_hashes = np.minimum.reduceat(line_hashes, starts)
        is_shared = (min_line_hashes < np.maximum.reduceat(line_hashes, starts)) | (
            min_line_hashes == keys[starts]
        )
        shared_indices = arrays.concat_ranges(starts[is_shared], sizes[is_shared])
        leaders = np.repeat(min_line_hashes[is_shared], sizes[is_shared])
        return pa.table(
            {
                "tag": line_hashes[shared_indices],
                "key": keys[shared_indices],
                "leader": leaders,
            }
        )

    return (
        postings.groupBy("shard")
        .applyInArrow(find_collisions, "tag bigint, key bigint, leader bigint")
        .groupBy("tag")
        .agg(
            F.collect_set("key").alias("keys"), F.collect_set("leader").alias("leaders")
        )
        .withColumn("keys", F.array_remove("keys", F.col("tag")))
    )


def _find_candidate_occurrences(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return every occurrence of the candidate lines.

    `item` is the line's digest. `text` is null unless the line has shared band `keys`.
    """
    return lines.join(hint_shuffle_hash(candidates.drop("leaders")), "tag").withColumns(
        {
            "item": F.unhex(F.md5("text")),
            "text": F.when(F.size("keys") > 0, F.col("text")),
        }
    )


def _build_candidate_items(
    occurrences: DataFrame, candidates: DataFrame, block_lines: int
) -> DataFrame:
    """Build one `link_components` item per distinct line that shares a band with another line."""
    roots = roots_of(candidates.select("tag", F.explode("leaders"))).toDF("tag", "home")
    block_fraction = F.greatest(F.length("text") / _BLOCK_CHARS, F.lit(1 / block_lines))
    return (
        occurrences.filter("text is not null")
        .select("tag", "item", "text", "keys")
        .distinct()
        .join(hint_shuffle_hash(roots), "tag")
        .select(
            "item",
            F.col("text").alias("payload"),
            F.least(block_fraction, F.lit(1)).alias("load"),
            "home",
            "keys",
            F.size("keys").alias("n_indexed"),
        )
    )


def _jaccard_matcher(threshold: Fraction, shingle_size: int) -> Matcher:
    """Build an exact Jaccard matcher over 64-bit shingle sets, with a bitmap prefilter.

    Each bit that differs between two bitmaps implies a shingle present in only one of the lines,
    so pairs that can't reach the threshold are pruned before their sets are intersected.
    """
    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator

    def extract_features(lines: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        features = []
        for chunk in arrays.chunk_text_batches(
            [pa.record_batch([lines], ["text"])], 1 << 16
        ):
            shingles, offsets = minhash.character_shingles(
                chunk["text"], shingle_size, np.uint64
            )
            bits = np.zeros((len(chunk), 1 << _BITMAP_BITS), bool)
            bits[arrays.offsets_to_run_ids(offsets), shingles >> 64 - _BITMAP_BITS] = (
                True
            )
            shingle_sets = map(
                arrays.sorted_set, arrays.split_by_offsets(shingles, offsets)
            )
            features += zip(shingle_sets, np.packbits(bits, 1).view(np.uint64))
        return features

    def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
        intersection_size = np.count_nonzero(a[a.searchsorted(b, "right") - 1] == b)
        return overlap_denominator * intersection_size >= overlap_numerator * (
            len(a) + len(b)
        )

    def link_block(block: Block) -> None:
        shingle_sets, bitmaps = zip(*block.payloads)
        sizes = np.array(list(map(len, shingle_sets)))
        bitmaps = np.array(bitmaps)
        labels, targets = block.labels, block.targets
        for probe in block.probes.tolist():
            targets = targets[targets != probe]
            candidates = targets[labels[targets] != labels[probe]]
            if not len(candidates):
                continue
            size_sums = sizes[candidates] + sizes[probe]
            hamming_distances = np.bitwise_count(
                bitmaps[candidates] ^ bitmaps[probe]
            ).sum(1, np.int64)
            for candidate in candidates[
                overlap_denominator * (size_sums - hamming_distances)
                >= 2 * overlap_numerator * size_sums
            ].tolist():
                if labels[candidate] != labels[probe] and are_similar(
                    shingle_sets[probe], shingle_sets[candidate]
                ):
                    block.unite(probe, candidate)

    return Matcher(extract_features, link_block)


def _find_duplicate_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the line `numbers` to remove per `document`: all but each component's first occurrence."""
    positions = store(
        occurrences.join(hint_shuffle_hash(components), "item", "left").select(
            F.coalesce("component", "item").alias("component"),
            F.struct("document", "number").alias("place"),
        )
    )
    first_positions = positions.groupBy("component").agg(F.min("place").alias("first"))
    return (
        join_null_safe(positions, hint_shuffle_hash(first_positions), ["component"])
        .filter("place != first")
        .groupBy("place.document")
        .agg(F.sort_array(F.collect_set("place.number")).alias("numbers"))
    )
