"""Deduplicate long passages across documents using a sparse suffix array.

1. Sample suffixes at minimisers (about one word in eighteen), keeping only those whose minimiser
   also occurs in another document.
2. Sort the suffixes in Spark. Each task compares neighbours and extends matches left and right.
3. Salt very frequent minimisers into buckets that are sorted separately. One aggregation then
   resolves each bucket's first occurrences across buckets, so the result is unchanged.
4. Remove the duplicated words from every document except the first that contains them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import arrays
from tarnhouse.llm.corpus import DOCUMENT_KEY_TYPE, select_key_and_text, load
from tarnhouse.llm.hot_keys import join_salted
from tarnhouse.llm.sparse_suffixes import (
    FIRST,
    LATER,
    Anchors,
    compare_sorted,
    find_anchors,
    word_matrix,
)
from tarnhouse.llm.steps import hint_shuffle_hash, store, materialize_result


def dedup_passages(
    documents: DataFrame,
    min_words: int = 50,
    anchor_words: int = 16,
    part_size: int = 50_000,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_repeated_words`, `n_removed_words`, spans and cleaned `text`.

    A word is repeated if it is in a run of `min_words` words that also occurs in another document,
    and removed if that document has a lower id. Whitespace between words is ignored, and words
    are compared by 32-bit hashes. `removed_spans` holds zero-based word indices with an exclusive
    `end`; a removed word's trailing whitespace is removed too. Neither `anchor_words` nor
    `part_size` (the maximum number of documents sorted together per anchor) affects the result.

    A null text is treated as empty, and a null id sorts last. Rows with the same id and text count
    as one document, but each gets an output row. Other columns are ignored, and empty input gives
    empty output.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = select_key_and_text(documents)

    def compute_matches() -> DataFrame:
        anchors = store(_extract_anchor_keys(texts, min_words, anchor_words))
        shared_anchors = store(_find_shared_anchors(anchors, part_size))
        suffixes = _extract_suffixes(
            texts.join(hint_shuffle_hash(shared_anchors), "document"),
            min_words,
            anchor_words,
        )
        return _group_matches_by_document(
            store(_matches(suffixes, min_words, anchor_words))
        )

    matched = texts.join(
        hint_shuffle_hash(materialize_result(documents.sparkSession, compute_matches)),
        "document",
        "left",
    )
    schema = """doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words bigint,
                removed_spans array<struct<start: bigint, end: bigint>>, text string"""
    return matched.mapInArrow(
        lambda batches: map(
            _remove_duplicate_spans, arrays.chunk_text_batches(batches)
        ),
        schema,
    )


def document_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur in an earlier document."""
    return dedup_passages(load(spark, data_dir, "documents"))


def _extract_anchor_keys(
    texts: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Return the distinct anchor `keys` of each `document`."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            anchors = find_anchors(
                *arrays.word_hashes(chunk["text"]), window_size, anchor_words
            )
            keys = anchors.key[np.lexsort((anchors.key, anchors.row))]
            distinct_mask = arrays.run_start_mask(anchors.row, keys)
            offsets = np.searchsorted(
                anchors.row[distinct_mask], np.arange(len(chunk) + 1)
            )
            keys = arrays.to_list_array(keys[distinct_mask], offsets)
            yield pa.record_batch([chunk["document"], keys], ["document", "keys"])

    return texts.mapInArrow(
        extract_keys, f"document {DOCUMENT_KEY_TYPE}, keys array<bigint>"
    )


def _find_shared_anchors(anchors: DataFrame, part_size: int) -> DataFrame:
    """Return the `anchors` each document shares with others, with their salt bucket counts."""
    postings = anchors.select("document", F.explode("keys").alias("key"))
    document_counts = postings.groupBy("key").count().filter("count > 1")
    shared_keys = document_counts.select(
        "key", F.ceil(F.col("count") / part_size).alias("parts")
    )
    return (
        join_salted(postings, store(shared_keys), "key", salt="document")
        .groupBy("document")
        .agg(F.collect_set(F.struct("key", "parts")).alias("anchors"))
    )


def _extract_suffixes(
    texts: DataFrame, window_size: int, anchor_words: int
) -> DataFrame:
    """Extract the `suffix` at each shared anchor and its reversed left context, `before`.

    Both are limited to the range covered by the anchor's windows. A sequence that occurs at several
    `places` in one document, as in a run of the same word, is emitted and sorted only once.
    """

    def extract(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = arrays.word_hashes(chunk["text"])
        anchors = find_anchors(words, offsets, window_size, anchor_words)
        shared_keys, bucket_counts = chunk["anchors"].flatten().flatten()
        n_buckets = (
            bucket_counts.take(pc.index_in(anchors.key, shared_keys))
            .fill_null(0)
            .to_numpy()
        )
        key, row, position, first_window, last_window = Anchors(
            *(column[n_buckets > 0] for column in anchors)
        )
        n_buckets = n_buckets[n_buckets > 0]
        codes = words.astype(np.uint32)
        n_left = position - first_window
        n_right = last_window + window_size - position
        left_words = codes[::-1][arrays.concat_ranges(len(codes) - position, n_left)]
        right_words = codes[arrays.concat_ranges(position, n_right)]
        group_columns = {
            "row": row,
            "group": key + chunk["salt"].to_numpy()[row] % n_buckets,
            "in_parts": n_buckets > 1,
            "suffix": arrays.to_binary_array(
                right_words, arrays.lengths_to_offsets(n_right)
            ),
            "before": arrays.to_binary_array(
                left_words, arrays.lengths_to_offsets(n_left)
            ),
        }
        table = pa.table({**group_columns, "place": position - offsets[row]})
        table = table.group_by(list(group_columns), use_threads=False).aggregate(
            [("place", "list")]
        )
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        columns["places"] = columns.pop("place_list")
        return pa.record_batch(
            {"document": chunk["document"].take(columns.pop("row")), **columns}
        )

    schema = f"""document {DOCUMENT_KEY_TYPE}, group bigint, in_parts boolean, suffix binary,
                 before binary, places array<bigint>"""
    salted = texts.withColumn("salt", F.xxhash64("document"))
    return salted.mapInArrow(
        lambda batches: map(extract, arrays.chunk_text_batches(batches, 1 << 19)),
        schema,
    )


def _matches(suffixes: DataFrame, window_size: int, anchor_words: int) -> DataFrame:
    """Find repeated word spans. Rows with a `window` hash still need resolving across buckets."""

    def compare_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_group(batches, "group"):
            right_context = word_matrix(batch["suffix"], window_size)
            left_context = word_matrix(batch["before"], window_size - anchor_words + 1)
            ranks = _document_ranks(batch["document"])
            states = compare_sorted(
                batch["group"].to_numpy(), ranks, right_context, left_context
            )

            is_salted = batch["in_parts"].to_numpy(zero_copy_only=False)
            is_unresolved = is_salted[:, None] & (states > 0) & (states != LATER)
            rows, j = np.nonzero(is_unresolved)
            hashes = _window_hashes(
                right_context[0][is_salted], left_context[0][is_salted]
            )
            yield _build_match_spans(
                batch,
                rows,
                j,
                j,
                window_size,
                states,
                pa.array(hashes[is_unresolved[is_salted]]),
            )

            states[states < FIRST] = 0
            is_boundary = np.diff(states, prepend=0, append=0) != 0
            rows, min_offsets = np.nonzero(is_boundary[:, :-1] & (states > 0))
            max_offsets = np.nonzero(is_boundary[:, 1:] & (states > 0))[1]
            null_hashes = pa.nulls(len(rows), pa.int64())
            yield _build_match_spans(
                batch, rows, min_offsets, max_offsets, window_size, states, null_hashes
            )

    schema = f"document {DOCUMENT_KEY_TYPE}, start bigint, end bigint, is_later boolean, window bigint"
    sorted_suffixes = suffixes.repartition("group").sortWithinPartitions(
        "group", "suffix"
    )
    return sorted_suffixes.mapInArrow(compare_suffixes, schema)


def _document_ranks(documents: pa.StructArray) -> np.ndarray:
    fields = [
        field.cast(pa.int64()).fill_null(0).to_numpy() for field in documents.flatten()
    ]
    order = np.lexsort(fields[::-1])
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(arrays.run_start_mask(*(field[order] for field in fields)))
    return ranks


def _window_hashes(right_words: np.ndarray, left_words: np.ndarray) -> np.ndarray:
    """Return a matrix whose column j hashes the window starting j words before each anchor."""
    words = np.hstack([right_words[:, ::-1], left_words])
    hashes = arrays.window_hashes(
        np.append(words, right_words[:1]).astype(np.uint64), right_words.shape[1]
    )
    return (
        hashes[: words.size]
        .reshape(words.shape)[:, : left_words.shape[1]]
        .view(np.int64)
    )


def _build_match_spans(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    min_offsets: np.ndarray,
    max_offsets: np.ndarray,
    window_size: int,
    states: np.ndarray,
    hashes: pa.Array,
) -> pa.RecordBatch:
    """Build one span for each occurrence of the selected suffixes.

    A span covers the windows that start `min_offsets` to `max_offsets` words before the anchor.
    """
    position_lists = suffixes["places"].take(rows)
    parent_indices = position_lists.value_parent_indices().to_numpy()
    positions = position_lists.flatten().to_numpy()
    return pa.record_batch(
        {
            "document": suffixes["document"].take(rows[parent_indices]),
            "start": positions - max_offsets[parent_indices],
            "end": positions - min_offsets[parent_indices] + window_size,
            "is_later": (states[rows, min_offsets] == LATER)[parent_indices],
            "window": hashes.take(parent_indices),
        }
    )


def _group_matches_by_document(matches: DataFrame) -> DataFrame:
    unresolved = matches.filter("window is not null")
    document_bounds = unresolved.groupBy("window").agg(
        F.min("document").alias("first"), F.max("document").alias("last")
    )
    resolved = join_salted(
        unresolved, document_bounds.filter("first != last"), "window", salt="document"
    )
    resolved = resolved.withColumn("is_later", F.col("document") != F.col("first"))
    return (
        matches.filter("window is null")
        .union(resolved.select(matches.columns))
        .groupBy("document")
        .agg(F.collect_set(F.struct("start", "end", "is_later")).alias("matches"))
    )


def _remove_duplicate_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Remove duplicate spans using vectorized operations on the chunk's text buffer."""
    data, text_starts = arrays.from_binary(chunk["text"])
    is_space = (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)
    follows_boundary = np.append(True, is_space)
    follows_boundary[text_starts] = True
    word_starts = np.append(
        np.flatnonzero(follows_boundary[:-1] & ~is_space), len(data)
    )
    offsets = np.searchsorted(word_starts, text_starts)

    rows = chunk["matches"].value_parent_indices().to_numpy()
    fields = chunk["matches"].flatten().flatten()
    starts, ends, is_later = (field.to_numpy(zero_copy_only=False) for field in fields)
    repeated = _merge_spans(rows, starts, ends, offsets)
    rows, starts, ends = removed = _merge_spans(
        rows[is_later], starts[is_later], ends[is_later], offsets
    )

    def sum_span_lengths(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return np.bincount(rows, ends - starts, len(chunk)).astype(np.int64)

    start_bytes = word_starts[offsets[rows] + starts]
    end_bytes = np.minimum(word_starts[offsets[rows] + ends], text_starts[rows + 1])
    deduped_data = np.delete(
        data, arrays.concat_ranges(start_bytes, end_bytes - start_bytes)
    )
    deduped_starts = text_starts - arrays.lengths_to_offsets(
        sum_span_lengths(rows, start_bytes, end_bytes)
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "doc_id": pc.struct_field(chunk["document"], "doc_id"),
            "n_words": np.diff(offsets),
            "n_repeated_words": sum_span_lengths(*repeated),
            "n_removed_words": sum_span_lengths(*removed),
            "removed_spans": arrays.to_list_array(
                spans, rows.searchsorted(np.arange(len(offsets)))
            ),
            "text": arrays.to_binary_array(deduped_data, deduped_starts).view(
                pa.string()
            ),
        }
    )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort word spans and merge overlapping or adjacent spans within each text."""
    # Leave a one-word gap between texts so that spans never merge across them.
    shifts = offsets[rows] + rows
    order = np.argsort(starts + shifts)
    rows = rows[order]
    starts = starts[order]
    shifts = shifts[order]
    running_max_end = np.maximum.accumulate(ends[order] + shifts)
    is_span_start = starts + shifts > np.append(-1, running_max_end)[:-1]
    return (
        rows[is_span_start],
        starts[is_span_start],
        (running_max_end - shifts)[np.roll(is_span_start, -1)],
    )
