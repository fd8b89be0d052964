"""Count byte-pair encoding (BPE) tokens without materializing them.

Each segment starts as a linked list of characters. A min-heap yields the lowest-ranked adjacent
pair, leftmost first on ties, and each merge adds up to two candidate pairs. The token count is the
initial symbol count minus the number of merges. The job runs as a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tarnhouse.llm.arrays import lengths_to_offsets, chunk_text_batches
from tarnhouse.llm.corpus import select_id_and_text, load, tokenizer_path
from tarnhouse.llm.segments import get_or_compute, split_segments

_WORD_MARK = "▁"
# Checks that our count matches SentencePiece on whitespace, digits, ligatures and unknown characters.
_PROBE_TEXT = "  The  ﬁrst 1234 unbelievably naïve\t<s> tokenizers \U00010348\n "


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and an `over_limit` flag for each document.

    `model_path` must point to a SentencePiece BPE model with byte fallback and no text
    normalization; other models are rejected. Counts match SentencePiece, excluding BOS and EOS.

    Null and empty texts have zero tokens. IDs are passed through, including nulls and duplicates.
    Other columns are ignored, and empty input produces empty output.
    """
    # Each Python worker populates its own copy of the empty cache and reuses it across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (read_ranks(model_path), {})
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, cache = broadcast_state.value

        def count_segment_tokens(segments: list[str]) -> pa.Array:
            return pa.array(
                [count_bpe_tokens(segment, ranks) for segment in segments], pa.int32()
            )

        for chunk in chunk_text_batches(batches, 1 << 22):
            n_bytes = pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
            # SentencePiece prepends a space (the dummy prefix) to every text.
            prefixed_texts = pc.binary_replace_slice(chunk["text"], 0, 0, " ")
            unique_segments, indices, offsets = split_segments(prefixed_texts)
            lengths = get_or_compute(
                cache, unique_segments, count_segment_tokens
            ).to_numpy()
            n_tokens = np.diff(lengths_to_offsets(lengths[indices])[offsets]) * (
                n_bytes > 0
            )
            yield pa.record_batch(
                [chunk["doc_id"], n_bytes, n_tokens, n_tokens > limit],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return select_id_and_text(documents).mapInArrow(count_partition, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, using the 32k SentencePiece vocabulary."""
    return count_tokens(
        load(spark, data_dir, "documents"), tokenizer_path("piece_bpe_32k.model")
    )


def read_ranks(model_path: str) -> dict[str, int]:
    """Map non-special pieces (word markers as spaces) to 1-based merge ranks. Equal scores tie."""
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace(_WORD_MARK, " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    score_ranks = {
        score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1], 1)
    }
    ranks = {piece: score_ranks[score] for piece, score in scores.items()}
    if (
        any(" " in piece.lstrip(" ") for piece in ranks)
        or model.normalize(_PROBE_TEXT) != f" {_PROBE_TEXT}".replace(" ", _WORD_MARK)
        or len(model.encode(_PROBE_TEXT)) != count_bpe_tokens(f" {_PROBE_TEXT}", ranks)
    ):
        raise ValueError(
            f"{model_path} is not a word-wise BPE model that leaves text unchanged"
        )
    return ranks


def count_bpe_tokens(segment: str, ranks: Mapping[str, int]) -> int:
    """Count the tokens in a segment, in O(n log n) time for n characters."""
    segment = segment.replace(_WORD_MARK, " ")
    get_rank, size = ranks.get, len(segment)
    # Symbols are indexed by start offset. `next_pos` is 0 after a merge into the left neighbour.
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    pair_ranks = map(get_rank, map(add, segment, segment[1:]))
    heap = [
        (rank, left, left + 1, left + 2) for left, rank in enumerate(pair_ranks) if rank
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_pos[left] != right or next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], next_pos[right], prev_pos[end] = end, 0, left
        if left and (rank := get_rank(segment[prev_pos[left] : end])):
            heappush(heap, (rank, prev_pos[left], left, end))
        if end < size and (rank := get_rank(segment[left : next_pos[end]])):
            heappush(heap, (rank, left, end, next_pos[end]))
    if segment.isascii():
        return size - n_merges
    # Byte fallback: an unmerged, out-of-vocabulary character takes one token per UTF-8 byte.
    fallback_chars = [
        c for i, c in enumerate(segment) if c not in ranks and next_pos[i] == i + 1
    ]
    return size - len(fallback_chars) + len("".join(fallback_chars).encode()) - n_merges
