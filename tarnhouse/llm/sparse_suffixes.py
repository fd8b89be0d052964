"""Array operations for passage deduplication: sampling suffixes and comparing sorted suffixes.

A window is `window_size` consecutive words. Its anchor is its minimiser: the leftmost n-gram of
`anchor_words` words with the smallest hash. Identical windows have the same anchor at the same
offset, and neighbouring windows usually share an anchor, so few suffixes need to be stored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tarnhouse.llm import arrays

# Window states: found in no other document, only in later documents, or in an earlier document.
UNIQUE, FIRST, LATER = 1, 2, 3


class Anchors(NamedTuple):
    """Minimisers of a batch of texts. Positions are word offsets from the start of the batch."""

    key: np.ndarray
    row: np.ndarray
    place: np.ndarray
    first_window: np.ndarray
    last_window: np.ndarray


def find_anchors(
    words: np.ndarray, offsets: np.ndarray, window_size: int, anchor_words: int
) -> Anchors:
    keys = arrays.window_hashes(words, anchor_words)
    rolling_min = keys >> 32 << 32 | np.arange(len(keys), dtype=np.uint64)
    n_candidates = window_size - anchor_words + 1
    n_covered = 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
        n_covered += shift
    window_starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window_size + 1, 0)
    )
    positions = rolling_min[window_starts].astype(np.uint32)
    is_run_start = arrays.run_start_mask(positions)
    positions = positions[is_run_start].astype(np.int64)
    rows = np.searchsorted(offsets, positions, "right") - 1
    last_windows = window_starts[np.roll(is_run_start, -1)]
    return Anchors(
        keys[positions].view(np.int64),
        rows,
        positions,
        window_starts[is_run_start],
        last_windows,
    )


def word_matrix(packed_codes: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack word codes into a zero-padded matrix and return it with the row lengths."""
    codes, offsets = arrays.from_binary(packed_codes, np.uint32)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = codes
    return matrix, lengths


def compare_sorted(
    groups: np.ndarray,
    document_ranks: np.ndarray,
    suffixes: tuple[np.ndarray, np.ndarray],
    left_context: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    """Return the state of the window starting j words before each anchor; 0 if not anchored there.

    Rows must be sorted by group and suffix, so suffixes with a common prefix are consecutive.
    Comparing neighbours extends each match to the right. Extending to the left, one word at a
    time, then splits each run into groups of rows with identical windows.
    """
    (right_words, n_right), (left_words, n_left) = suffixes, left_context
    window_size = right_words.shape[1]
    match_lengths = np.logical_and.accumulate(
        right_words[1:] == right_words[:-1], 1
    ).sum(1)
    common_prefix_lengths = np.append(
        0, np.minimum(match_lengths, np.minimum(n_right[1:], n_right[:-1]))
    )
    common_prefix_lengths[arrays.run_start_mask(groups)] = 0

    states = np.zeros(left_words.shape, np.int8)
    left_hashes = np.zeros(len(groups), np.uint64)
    for j in range(left_words.shape[1]):
        valid_rows = np.flatnonzero((n_left >= j) & (n_right >= window_size - j))
        if len(valid_rows):
            run_ids = np.cumsum(
                common_prefix_lengths < window_size - j, dtype=np.uint64
            )
            window_keys = (left_hashes + run_ids)[valid_rows]
            order = np.argsort(window_keys)
            states[valid_rows[order], j] = _classify_windows(
                window_keys[order], document_ranks[valid_rows[order]]
            )
        left_hashes += left_words[:, j]
        left_hashes *= arrays.MULTIPLIER
    return states


def _classify_windows(
    window_keys: np.ndarray, document_ranks: np.ndarray
) -> np.ndarray:
    is_run_start = arrays.run_start_mask(window_keys)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    has_earlier = (
        document_ranks > np.minimum.reduceat(document_ranks, run_starts)[run_ids]
    )
    has_later = (
        document_ranks < np.maximum.reduceat(document_ranks, run_starts)[run_ids]
    )
    return np.select([has_earlier, has_later], [LATER, FIRST], UNIQUE)
