"""Text quality classifier that compares compressed sizes under two Zstandard dictionaries.

One dictionary is trained on good texts and one on bad texts. A text's margin is its compressed size
with the bad dictionary minus its size with the good one, per byte of text. Training is k-fold: each
dictionary pair holds out one fold, and the out-of-fold margins calibrate the score by isotonic
regression. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import chunk_text_batches
from tarnhouse.llm.corpus import (
    doc_id,
    select_id_and_text,
    load,
    resolve_quality_labels,
)

_LEVEL = 3
# Added to every text's length so that a one-byte difference doesn't inflate a short text's margin.
_DAMPING_BYTES = 64
# The dictionary trainer needs enough input. Below these limits, raw text is used as the dictionary.
_MIN_TRAINING_TEXTS = 8
_MIN_TRAINING_BYTES = 1024


class CompressionModel(NamedTuple):
    """The (bad, good) dictionary pairs and the knots of the margin-to-score calibration curve."""

    dictionaries: list[tuple[bytes, bytes]]
    margins: list[float]
    scores: list[float]


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_per_class: int = 3000,
    max_sample_chars: int = 4096,
    dictionary_bytes: int = 1 << 17,
    num_folds: int = 4,
) -> CompressionModel:
    """Fit the classifier on a bounded sample of the documents labelled with `quality` 0 or 1.

    Samples at most `max_per_class` texts per class by id hash and truncates each to
    `max_sample_chars` characters. Calibration reweights the sample to the full class distribution.
    Null and conflicting labels are ignored. If only one class is labelled, the score is a constant
    biased toward that class. With no labels, it is 0.5.
    """
    valid_labels = resolve_quality_labels(labels).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    class_sizes = dict(valid_labels.groupBy("is_good").count().collect())
    bad_labels, good_labels = (
        valid_labels.filter(F.col("is_good") == is_good)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for is_good in (False, True)
    )
    sample = sorted(
        select_id_and_text(documents)
        .join(F.broadcast(bad_labels.union(good_labels)), "doc_id")
        .groupBy("is_good", F.xxhash64("doc_id"))
        .agg(F.min(F.substring("text", 1, max_sample_chars)))
        .collect()
    )
    texts = np.array([text.encode() for _, _, text in sample], object)
    is_good = np.array([row[0] for row in sample], bool)
    if is_good.all() or not is_good.any():
        return CompressionModel(
            [(b"", b"")], [0.0], [(is_good.sum() + 1) / (len(is_good) + 2)]
        )

    dictionary_pairs = []
    out_of_fold_margins = np.zeros(len(texts))
    for fold in range(num_folds):
        is_held_out = np.arange(len(texts)) % num_folds == fold
        training_texts = texts[~is_held_out & ~is_good], texts[~is_held_out & is_good]
        dictionary_pairs.append(
            _train_dictionary_pair(*training_texts, dictionary_bytes, fold)
        )
        out_of_fold_margins[is_held_out] = _compute_margins(
            texts[is_held_out], dictionary_pairs[-1:]
        )
    weights = np.where(
        is_good,
        class_sizes[True] / is_good.sum(),
        class_sizes[False] / (~is_good).sum(),
    )
    return CompressionModel(
        dictionary_pairs, *_fit_isotonic_knots(out_of_fold_margins, is_good, weights)
    )


def score_documents(
    documents: DataFrame, model: CompressionModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1), `predicted` (1 if score >= `threshold`) and `margin` per row.

    The score depends only on the full text. Null and empty texts get margin 0 and the corresponding
    score. Ids are passed through, including nulls and duplicates. Other columns are ignored, and
    empty input produces empty output.
    """
    dictionaries, knot_margins, knot_scores = model

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, 1 << 23):
            margins = _compute_margins(
                chunk["text"].cast(pa.binary()).to_pylist(), dictionaries
            )
            scores = np.interp(margins, knot_margins, knot_scores)
            yield pa.record_batch(
                [
                    chunk["doc_id"],
                    scores,
                    (scores >= threshold).astype(np.int32),
                    margins,
                ],
                ["doc_id", "score", "predicted", "margin"],
            )

    schema = "doc_id bigint, score double, predicted int, margin double"
    return select_id_and_text(documents).mapInArrow(score_batches, schema)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 25% `held_out` split."""
    documents = load(spark, data_dir, "documents")
    model = fit_classifier(
        documents, load(spark, data_dir, "labels").filter(~_is_held_out())
    )
    return score_documents(documents, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def _is_held_out() -> Column:
    return (F.crc32(doc_id().cast("string")) % 4).eqNullSafe(2)


def _train_dictionary_pair(
    bad: np.ndarray, good: np.ndarray, max_bytes: int, fold: int
) -> tuple[bytes, bytes]:
    """Train both dictionaries with the same target size and sample count to avoid class bias.

    The majority class is undersampled, using a different subset in each fold.
    """
    num_samples = min(len(bad), len(good))
    bad, good = (
        np.roll(texts, fold * num_samples)[:num_samples] for texts in (bad, good)
    )
    dict_size = min(max_bytes, *(sum(map(len, texts)) // 2 for texts in (bad, good)))

    def train(texts: Sequence[bytes]) -> bytes:
        texts = [text for text in texts if text]
        if len(texts) < _MIN_TRAINING_TEXTS or dict_size < _MIN_TRAINING_BYTES:
            return b"".join(text[: dict_size // len(texts) + 1] for text in texts)
        options = {"k": 200, "d": 8, "split_point": 1.0, "level": _LEVEL}
        return zstandard.train_dictionary(dict_size, texts, **options).as_bytes()

    return train(bad), train(good)


def _compute_margins(
    texts: Sequence[bytes], dictionary_pairs: Sequence[tuple[bytes, bytes]]
) -> np.ndarray:
    def compressed_sizes(dictionary: bytes) -> np.ndarray:
        compressor = zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return np.array([len(compressor.compress(text)) for text in texts])

    bytes_saved = np.mean(
        [
            compressed_sizes(bad) - compressed_sizes(good)
            for bad, good in dictionary_pairs
        ],
        0,
    )
    return bytes_saved / (np.array([len(text) for text in texts]) + _DAMPING_BYTES)


def _fit_isotonic_knots(
    margins: np.ndarray, is_good: np.ndarray, weights: np.ndarray
) -> tuple[list[float], list[float]]:
    """Fit an isotonic curve by pooling adjacent violators (PAVA), using pool centroids as knots.

    As in Platt scaling, the 0/1 target for a class of n texts is smoothed by 1 / (n + 2).
    """
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    pools: list[np.ndarray] = []
    for index in np.lexsort((-targets, margins)):
        pool = weights[index] * np.array([1, margins[index], targets[index]])
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0] - 1e-9:
            pool = pool + pools.pop()
        pools.append(pool)
    weight_sums, margin_sums, target_sums = np.array(pools).T
    return [-1.0, *(margin_sums / weight_sums).tolist(), 1.0], [
        0.0,
        *(target_sums / weight_sums).tolist(),
        1.0,
    ]
