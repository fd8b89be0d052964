"""MinHash band keys over character shingles, vectorized over an Arrow array of texts.

Signatures use one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once and
assigned to one bin. Densification fills empty bins from others in a fixed random order
(Shrivastava, 2017), so each bin's collision probability equals the texts' Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tarnhouse.llm.arrays import (
    MULTIPLIER,
    from_binary,
    lengths_to_offsets,
    shingle_hashes,
)

_VALUE_BITS = 22
_EMPTY_BIN = np.iinfo(np.uint32).max


def character_shingles(
    texts: pa.Array, width: int, dtype: np.dtype = np.uint32
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of `width` code points, and the per-text offsets."""
    code_points = np.frombuffer(
        str(from_binary(texts)[0].data, "utf-8").encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return shingle_hashes(np.add(code_points, 1, dtype=dtype), offsets, width)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute MinHash signatures of shape (bins, texts) from 32-bit shingle hashes."""
    num_texts = len(offsets) - 1
    hashes = shingles ^ shingles >> 15
    hashes *= np.uint32(MULTIPLIER >> 32)
    bin_indices = np.repeat(np.arange(num_texts) * num_bins, np.diff(offsets))
    bin_indices += (hashes >> 16) * np.uint32(num_bins) >> 16
    hashes *= np.uint32(MULTIPLIER >> 32)
    signatures = np.full(num_texts * num_bins, _EMPTY_BIN, np.uint32)
    np.minimum.at(signatures, bin_indices, hashes >> 32 - _VALUE_BITS)
    signatures = np.ascontiguousarray(signatures.reshape(num_texts, num_bins).T)
    # Each densification pass doubles the bins an empty bin can be filled from. Setting the pass's
    # bit makes copied values larger than all earlier ones, so the minimum preserves filled bins.
    rng = np.random.default_rng(0)
    for bit in range(_VALUE_BITS, 32):
        fill_values = signatures[rng.permutation(num_bins)]
        fill_values |= np.uint32(1 << bit)
        np.minimum(signatures, fill_values, out=signatures)
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a matrix of 64-bit LSH keys with one row per band and one column per text."""
    keys = np.repeat(
        np.arange(1, num_bands + 1, dtype=np.uint64)[:, None], signatures.shape[1], 1
    )
    keys *= MULTIPLIER
    for rows in signatures.reshape(-1, *keys.shape):
        keys += rows
        keys *= MULTIPLIER
    return keys.view(np.int64)
