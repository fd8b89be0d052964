"""Pipeline from raw documents to training sequences: filtering, deduplication, mixing and packing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the `documents` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.llm import exact_dedup, jaccard_join, mixing, packing, quality_rules
from tarnhouse.llm.corpus import load, tokenizer_path
from tarnhouse.llm.steps import materialize_result


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.drop_low_quality(docs, load(spark, sf_dir, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the smallest id (nulls last)."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group and all documents with no words."""
    return jaccard_join.drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3, 1, ..., ordering the null source last.

    Each document that contains words appears 0 to 3 times in the output.
    """
    return mixing.mix(docs, mixing.cycling_weights(1, 2, 3))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 2048-token sequences. Return one row per chunk."""
    return packing.pack_documents(docs, tokenizer_path(packing.DEFAULT_TOKENIZER))


STAGES = [
    ("quality_rules", keep_good),
    ("exact_dedup", keep_distinct),
    ("ngram_jaccard_join", keep_dissimilar),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""

    def run_stages(num_stages: int) -> DataFrame:
        if num_stages == 0:
            return load(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
