"""Corpus tables and the text, word and document key definitions shared by all operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct
from tarnhouse.llm.steps import hint_shuffle_hash, store

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY_TYPE = "struct<no_id: boolean, doc_id: bigint, fingerprint: bigint>"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def has_word(text: Column) -> Column:
    """Check for a non-whitespace character. Unlike a regex, this avoids decoding the text."""
    return F.ltrim(text, F.lit(" \t\n\x0b\x0c\r")) != ""


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return documents.select(doc_id().alias("doc_id"), text_or_empty().alias("text"))


def document_key() -> Column:
    """Build a composite key that distinguishes documents even when ids are duplicated or null.

    Keys sort by id, nulls last, and rows with the same id and text share a key. The key is never
    null, so it doesn't need a null-safe join.
    """
    return named_struct(
        no_id=doc_id().isNull(),
        doc_id=doc_id(),
        fingerprint=F.xxhash64(text_or_empty()),
    )


def select_key_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )


def resolve_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one `is_good` flag per labelled `doc_id`, dropping null and conflicting labels."""
    return (
        labels.filter(doc_id().isNotNull() & F.col("quality").isin(0, 1))
        .groupBy(doc_id().alias("doc_id"))
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter("lowest = highest")
        .select("doc_id", (F.col("lowest") == 1).alias("is_good"))
    )


def select_kept_documents(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one full row for each `document` key marked `kept` in `keep_flags`.

    `keep_flags` must have one row per input row. Only rows with duplicate keys are compared, and
    the one with the smallest hash is kept.
    """
    keys = keep_flags.groupBy("document").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    keyed_rows = documents.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    keyed_rows = keyed_rows.join(
        hint_shuffle_hash(store(keys.filter("kept"))), "document"
    )
    min_hash_row = F.min_by(
        "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = (
        keyed_rows.filter("rows > 1").groupBy("document").agg(min_hash_row.alias("row"))
    )
    return (
        keyed_rows.filter("rows = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
