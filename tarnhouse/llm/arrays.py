"""Array arithmetic on the texts of one Arrow batch, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# What a row is charged besides its text, so that a slice of short texts has few rows too.
_ROW_BYTES = 32


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 21, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Whole rows in slices of at most `max_bytes` of text, or of one longer row."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < batch.num_rows:
            fitting = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
            stop = max(start + 1, int(fitting))
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices `start .. start + length - 1` of all runs, one run after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Marks the first element and each one that differs from its predecessor in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Each run of values as one string of bytes."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    strings: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets behind texts or byte strings without nulls, uncopied."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, and each text's offsets into them."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    spellings = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
    )
    offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` consecutive unsigned values, in their own type."""
    count = max(len(values) - width + 1, 0)
    hashes = np.zeros(count, values.dtype)
    multiplier = MULTIPLIER.astype(values.dtype)
    for shift in range(width):
        hashes += values[shift : shift + count]
        hashes *= multiplier
    return hashes


def shingle_hashes(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The window hashes inside each run, and their offsets.

    A shorter run is one shingle as a whole, and an empty one has none.
    """
    lengths = np.diff(offsets)
    missing = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if missing.any():
        values = np.insert(values, np.repeat(offsets[1:], missing), 0)
        lengths = lengths + missing
    ends = np.cumsum(lengths)[lengths > 0]
    inside = np.ones(len(values), bool)
    inside[(ends[:, None] - np.arange(1, width)).ravel()] = False
    hashes = window_hashes(values, width)
    return hashes[inside[: len(hashes)]], lengths_to_offsets(
        np.maximum(lengths - width + 1, 0)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by a numeric key, cut anew so that no batch ends inside a group."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = int(np.searchsorted(keys, keys[-1]))
        if last_start or held and held[-1][key][0].as_py() != keys[-1]:
            yield pa.concat_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.concat_batches(held)


def sorted_set(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[run_start_mask(values)]


def split_by_offsets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    return [values[start:stop] for start, stop in pairwise(offsets.tolist())]
