"""Pack tokenized documents into as few training sequences as possible, with minimal splitting.

Texts are tokenized in one scan. Only the histogram of piece lengths is collected to the driver.
`packing_plan` uses it to allocate slots for each length, and the n-th piece of a given length is
assigned to the n-th slot for that length.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    chunk_text_batches,
)
from tarnhouse.llm.corpus import select_id_and_text, load, tokenizer_path
from tarnhouse.llm.packing_plan import Configuration, plan_sequences
from tarnhouse.llm.segments import get_or_compute, split_segments
from tarnhouse.llm.steps import store
from tarnhouse.session import create_local_dataframe

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Options that make matching an added token depend on the surrounding text.
_CONTEXT_OPTIONS = ("single_word", "lstrip", "rstrip")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a training sequence.

    Returns `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id` and `offset` per piece.

    Each document is encoded with the given `tokenizers` file and terminated with `end_id`. One
    longer than `capacity` is split into full-length pieces, with any remainder in the first piece.
    Pieces in a sequence are contiguous from offset 0. `with_ids` also returns the token `ids`.

    A null or empty text produces one piece containing only `end_id`. Every row is packed,
    including duplicates, and null ids are passed through. Other columns are ignored, and empty
    input produces empty output.
    """
    pieces = store(
        _tokenize_into_pieces(documents, tokenizer_file, capacity, end_id, with_ids)
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    # Safe to broadcast: the slot table's size is bounded by the capacity, not the corpus size.
    slots = F.broadcast(
        _build_slots(documents.sparkSession, plan_sequences(length_counts))
    )
    return (
        _rank_within_length(pieces)
        .join(slots, "length")
        .filter("rank >= first_rank and rank < end_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) div times as sequence_id",
            "first_offset + (rank - first_rank) % times * length as `offset`",
        )
    )


def build_packed_sequences(
    documents: DataFrame, tokenizer_file: str, **options: int
) -> DataFrame:
    """Build one training row per `sequence_id`, with its token `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pack_documents(documents, tokenizer_file, with_ids=True, **options)
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 2048 byte-level BPE tokens."""
    return pack_documents(
        load(spark, data_dir, "documents"), tokenizer_path(DEFAULT_TOKENIZER)
    )


def _tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool,
) -> DataFrame:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    can_encode_by_segment = _splits_before_spaces(json.loads(tokenizer_json))
    # Each Python worker populates its own copy of the empty cache and reuses it across tasks.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, {})
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serialized_tokenizer, cache = broadcast_state.value
        tokenizer = None
        for chunk in chunk_text_batches(batches, 1 << 22):
            tokenizer = tokenizer or _load_tokenizer(serialized_tokenizer)
            if can_encode_by_segment:
                token_ids, offsets = _encode_by_segment(tokenizer, chunk["text"], cache)
            else:
                token_ids, offsets = _encode_texts(tokenizer, chunk["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype(
                "<i4", copy=False
            )
            pieces = _split_into_pieces(
                chunk["doc_id"], token_ids, np.diff(offsets) + 1, capacity
            )
            yield pieces if with_ids else pieces.drop_columns("ids")

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return select_id_and_text(documents).mapInArrow(
        tokenize_batches, schema + ", ids array<int>" * with_ids
    )


def _splits_before_spaces(tokenizer_config: dict) -> bool:
    """Check for a plain byte-level tokenizer, whose tokens never cross segment boundaries."""
    pre_tokenizer = tokenizer_config["pre_tokenizer"] or {}
    return (
        tokenizer_config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(map(token.get, _CONTEXT_OPTIONS))
            for token in tokenizer_config["added_tokens"]
        )
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encoded = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    token_ids = pa.array(encoded, pa.list_(pa.int32()))
    return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()


def _encode_by_segment(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict
) -> tuple[np.ndarray, np.ndarray]:
    def encode(segments: list[str]) -> pa.Array:
        encoded_batches = [pa.array([], pa.list_(pa.int32()))]
        for batch in batched(segments, 2048):
            encoding = tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(encoding.word_ids, minlength=len(batch))
            encoded_batches.append(
                to_list_array(
                    np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
                )
            )
        return pa.concat_arrays(encoded_batches)

    distinct_segments, segment_indices, offsets = split_segments(
        texts, at_punctuation=True
    )
    token_ids = get_or_compute(cache, distinct_segments, encode).take(segment_indices)
    return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[offsets]


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = (doc_lengths + capacity - 1) // capacity
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    offsets = lengths_to_offsets(ends - starts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": [
                zlib.crc32(piece) for piece in np.split(token_ids, offsets[1:-1])
            ],
            "ids": to_list_array(token_ids, offsets),
        }
    )


def _build_slots(spark: SparkSession, plan: dict[Configuration, int]) -> DataFrame:
    """Map ranges of piece ranks to sequence positions, one row per configuration and length."""
    rows, next_rank, first_sequence = [], {}, 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, multiplicity in configuration:
            rank = next_rank.get(length, 0)
            next_rank[length] = rank + num_sequences * multiplicity
            rows.append(
                (length, rank, next_rank[length], multiplicity, first_sequence, offset)
            )
            offset += length * multiplicity
        first_sequence += num_sequences
    schema = """length bigint, first_rank bigint, end_rank bigint, times bigint,
                first_sequence bigint, first_offset bigint"""
    return create_local_dataframe(spark, rows, schema)


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, with salting because lengths can be heavily skewed."""
    num_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_cols = ["doc_id", "piece", "ids_crc32"]
    salted = pieces.withColumn("lane", F.pmod(F.xxhash64(*key_cols), num_salts))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .withColumn("lane_start", preceding_count)
    )
    rank_within_salt = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy(*key_cols)) - 1
    )
    return (
        salted.join(salt_offsets, ["length", "lane"])
        .withColumn("rank", F.col("lane_start") + rank_within_salt)
        .select(*pieces.columns, "rank")
    )
