"""Split texts at guaranteed token boundaries so that each distinct segment is tokenized once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.arrays import to_binary_array, from_binary

# UTF-8 lead bytes of all non-ASCII whitespace characters and the word boundary marker U+2581.
_TWO_BYTE_SPACE_LEAD = 0xC2
_THREE_BYTE_SPACE_LEADS = (0xE1, 0xE2, 0xE3)


def split_segments(
    texts: pa.Array, at_punctuation: bool = False
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space that follows a known non-whitespace character.

    `at_punctuation` also splits at periods, commas and newlines where the byte-level pattern is
    guaranteed to. Returns the distinct segments, the dictionary index of each segment occurrence,
    and each text's offsets into those indices. An empty text has no segments.
    """
    data, offsets = from_binary(texts)
    spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = True
    after_multibyte = spaces[data[spaces - 1] >= 0x80]
    is_boundary[after_multibyte[data[after_multibyte - 2] == _TWO_BYTE_SPACE_LEAD]] = (
        False
    )
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 3], _THREE_BYTE_SPACE_LEADS)]
    ] = False
    if at_punctuation:
        is_boundary[_find_punctuation_boundaries(data)] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _find_punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of safe split points at punctuation and newlines.

    These lie between an ASCII letter and a period or comma, and around newlines in printable ASCII.
    """
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    prev_lowercase = data[punctuation - 1] | 0x20
    newlines = np.flatnonzero(data[1:-1] == ord("\n")) + 1
    signed = data.view(np.int8)
    newlines = newlines[signed[newlines - 1] > 0x20]
    after_letters = punctuation[
        (prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))
    ]
    return np.concatenate(
        [after_letters, newlines, newlines[signed[newlines + 1] > 0x20] + 1]
    )


def get_or_compute(
    cache: dict[str, pa.Array],
    segments: pa.Array,
    compute: Callable[[list[str]], pa.Array],
    max_bytes: int = 48 << 20,
) -> pa.Array:
    """Return a value for each of the distinct `segments`, computing and caching any misses.

    `cache` starts empty and stops growing once full, without eviction: frequent segments come early.
    """
    # Release the memory freed after splitting the texts, which Arrow's pool would otherwise retain.
    pa.default_memory_pool().release_unused()
    if not cache:
        cache.update(segments=segments[:0], values=compute([]))
    segment_indices = pc.index_in(cache["segments"], value_set=segments)
    value_indices = np.full(len(segments), -1)
    value_indices[segment_indices.drop_null().to_numpy()] = pc.indices_nonzero(
        segment_indices.is_valid()
    ).to_numpy()
    misses = np.flatnonzero(value_indices < 0)
    value_indices[misses] = len(segment_indices) + np.arange(len(misses))
    new_segments = segments.take(misses)
    values = pa.concat_arrays(
        [cache["values"], compute(new_segments.to_numpy(False).tolist())]
    )
    if cache["segments"].nbytes + new_segments.nbytes + values.nbytes <= max_bytes:
        cache.update(
            segments=pa.concat_arrays([cache["segments"], new_segments]), values=values
        )
    return values.take(value_indices)
