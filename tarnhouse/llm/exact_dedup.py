"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Texts are read once and never shuffled. Each input partition builds one sorted run of digests per
range of the digest space. In round r, the runs of partition p are merged into partition
p - p mod fan_in**r, as in a binomial reduction. Each merge keeps one entry per distinct text, with
its smallest identifier and row count. A text with a billion copies therefore contributes at most
`fan_in` entries to a merge, and range partitioning keeps even the final merges small and parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.columns import named_struct
from tarnhouse.llm.corpus import select_key_and_text, load, select_kept_documents
from tarnhouse.llm.hot_keys import join_salted
from tarnhouse.llm.steps import store

# Matches whitespace runs that aren't already a single space.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

EXACT_DUPLICATES_SQL = r"""
with digests as (
    select doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents)
select doc_id,
       min(doc_id) over (partition by text_sha256) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       row_number() over (partition by text_sha256 order by doc_id nulls last) = 1 as kept,
       text_sha256
from digests
"""


def find_exact_duplicates(
    documents: DataFrame, fan_in: int = 16, run_length: int = 1024
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and the `document` key per row.

    Texts are duplicates if they are identical after collapsing each whitespace run to one space. To
    guard against collisions, entries merge only if their SHA-256, length and a second, independent
    hash all match. `run_length` is the approximate maximum number of distinct texts per sorted run.

    Null text is treated as empty, and all empty texts form one group. Null ids sort last, so such a
    row is kept only if every id in its group is null. Identical rows are all returned and counted,
    but only one is marked `kept`. Other columns are ignored, and empty input produces empty output.
    """
    if fan_in < 2:
        raise ValueError("A merge needs a fan_in of at least 2")
    digests = store(_compute_digests(documents))
    row_count, max_partition_id = digests.agg(F.count("*"), F.max("holder")).first()
    runs = _build_sorted_runs(digests, row_count // run_length + 1)
    stride = 1
    while stride <= (max_partition_id or 0):
        stride *= fan_in
        runs = _merge_round(runs, stride)
    # With plain `inline`, Spark would re-evaluate each merge just to check that it is non-empty.
    groups = runs.select(F.inline_outer("run"))
    return join_salted(digests, groups, "digest", salt="row").select(
        F.col("document.doc_id").alias("doc_id"),
        F.col("keeper.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
        "document",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all original columns."""
    return select_kept_documents(documents, find_exact_duplicates(documents))


def document_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(load(spark, data_dir, "documents")).drop("document")


def _digest(text: Column) -> Column:
    return named_struct(
        sha256=F.unhex(F.sha2(text, 256)),
        size=F.octet_length(text),
        check=F.xxhash64(text),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    normalized = select_key_and_text(documents).withColumn(
        "text", F.regexp_replace("text", _WHITESPACE_PATTERN, " ")
    )
    return normalized.select(
        "document",
        _digest(F.col("text")).alias("digest"),
        F.spark_partition_id().alias("holder"),
        F.monotonically_increasing_id().alias("row"),
    )


def _build_sorted_runs(digests: DataFrame, num_ranges: int) -> DataFrame:
    """Build the merge tree's leaves: one sorted, deduplicated run per partition and digest range."""
    identifier = F.struct("document.no_id", "document.doc_id", "row")
    hash_fraction = (
        F.conv(F.hex(F.substring("digest.sha256", 1, 6)), 16, 10).cast("long") / 2.0**48
    )
    return (
        digests.groupBy("holder", "digest")
        .agg(F.min(identifier).alias("keeper"), F.count("*").alias("copies"))
        .groupBy("holder", F.floor(hash_fraction * num_ranges).alias("range"))
        .agg(
            F.sort_array(F.collect_list(F.struct("digest", "keeper", "copies"))).alias(
                "run"
            )
        )
    )


def _merge_round(runs: DataFrame, stride: int) -> DataFrame:
    """Merge the runs of every `stride` consecutive partitions, summing the counts per digest.

    Sorting makes entries with the same digest adjacent, with the smallest identifier first.
    """
    run, group_starts = F.col("run"), F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~run[index]["digest"].eqNullSafe(F.get(run, index - 1)["digest"])

    def merge_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(run))
        counts = F.slice(run, start + 1, end - start)["copies"]
        return run[start].withField(
            "copies", F.reduce(counts, F.lit(0).cast("long"), _add)
        )

    return (
        runs.groupBy(
            (F.col("holder") - F.col("holder") % stride).alias("holder"), "range"
        )
        .agg(F.sort_array(F.flatten(F.collect_list("run"))).alias("run"))
        .withColumn(
            "heads", F.filter(F.sequence(F.lit(0), F.size(run) - 1), is_group_start)
        )
        .select("holder", "range", F.transform(group_starts, merge_group).alias("run"))
    )


def _add(a: Column, b: Column) -> Column:
    return a + b
