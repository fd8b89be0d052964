"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each source's target is a number of full passes plus a remainder. Every document gets a
deterministic hash, and the remainder consists of the documents that hash below the source's
threshold. A histogram of word counts by source and hash prefix locates the bucket where the budget
is exhausted; only that bucket is refined, until it holds a single hash value. Documents are never
sorted, and samples are nested: a larger budget selects a superset of a smaller one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.llm.corpus import WORD_PATTERN, doc_id, has_word, load, text_or_empty
from tarnhouse.llm.steps import store
from tarnhouse.operators.joins import join_null_safe

# Maps a column of distinct source names to their weights.
Weights = Callable[[Column], Column]

_SAMPLE_HASH_BITS = 60

SOURCE_TARGETS_SQL = r"""
with recursive sizes as (
    select doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) as size
    from documents),
sources as (
    select source, sum(size)::bigint as source_size,
           (row_number() over (order by source nulls last) - 1) % 3 + 1 as weight
    from sizes group by source),
levels(step, level) as (
    select 0, sum(source_size) / sum(weight) from sources
    union all
    select step + 1,
           (select (sum(source_size) - sum(if(level * weight > 3 * source_size, 3 * source_size, 0)))
                   / sum(if(level * weight > 3 * source_size, 0, weight))
            from sources)
    from levels where step < (select count(*) from sources))
select doc_id, size, source_size,
       least(3 * source_size, weight * (select max(level) from levels))::double as target
from sizes join sources on sizes.source is not distinct from sources.source
"""


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using `default` for unlisted and null sources."""
    names = F.lit(list(weights)).cast("array<string>")
    weight_map = F.map_from_arrays(
        names, F.lit(list(map(float, weights.values()))).cast("array<double>")
    )
    return lambda source: F.coalesce(
        F.try_element_at(weight_map, source), F.lit(default)
    )


def cycling_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weight(source: Column) -> Column:
        rank = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.lit(list(map(float, weights)))[rank % len(weights)]

    return assign_weight


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    bucket_bits: int = 10,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `copies` and `source` per row.

    The budget, `share` times the total word count, is allocated to sources by weight. Each target
    is capped at `max_passes` times the source's size, and the excess is redistributed by weight.
    Documents are sampled whole, so a source misses its target by at most half the size of the
    document at its threshold.

    A null text has size 0, and rows of size 0 are never sampled. A null source is treated as a
    separate source, and null ids are allowed. Rows with the same id and text have the same hash
    and are sampled identically. Other columns are ignored, and empty input produces empty output.
    """
    sizes = store(_compute_document_sizes(documents))
    thresholds = _compute_sampling_thresholds(
        sizes, _compute_source_targets(sizes, weights, share, max_passes), bucket_bits
    )
    copies = _copy_count(F.col("size") > 0)
    return join_null_safe(sizes, thresholds, ["source"]).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def mix(
    documents: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_passes: int = 3,
    bucket_bits: int = 10,
) -> DataFrame:
    """Return each row, with all its columns, once per copy assigned by `plan_mix`."""
    sizes = store(_compute_document_sizes(documents))
    thresholds = _compute_sampling_thresholds(
        sizes, _compute_source_targets(sizes, weights, share, max_passes), bucket_bits
    )
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        _sample_hash().alias("draw"),
        has_word(text_or_empty()).alias("has_words"),
    )
    repeats = F.array_repeat(F.lit(True), _copy_count(F.col("has_words")).cast("int"))
    repeated = join_null_safe(rows, thresholds, ["source"]).select(
        "row", F.explode(repeats)
    )
    return repeated.select("row.*")


def document_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a mix with source weights 1, 2, 3, 1, ..."""
    return plan_mix(load(spark, data_dir, "documents"), cycling_weights(1, 2, 3))


def _sample_hash() -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(doc_id(), text_or_empty()), 64 - _SAMPLE_HASH_BITS
    )


def _copy_count(has_words: Column) -> Column:
    in_remainder = (F.col("draw") < F.col("threshold")).cast("long")
    return F.when(has_words, F.col("passes") + in_remainder).otherwise(0)


def _compute_document_sizes(documents: DataFrame) -> DataFrame:
    return documents.select(
        doc_id().alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        _sample_hash().alias("draw"),
    )


def _compute_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_passes: int
) -> DataFrame:
    """Compute each source's size and target by water-filling.

    Sources reach their caps in order of cap / weight. Capping the first k sources determines the
    level (words per unit of weight) for the rest, and the correct k maximizes that level. The
    unpartitioned windows only process one row per source.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * max_passes
    global_window = Window.partitionBy()
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "source")
    capped_words = (
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, 0)) - cap
    )
    capped_weight = (
        F.sum(weight).over(cap_window.rowsBetween(Window.unboundedPreceding, 0))
        - weight
    )
    words_per_weight = F.try_divide(
        F.sum("source_size").over(global_window) * share - capped_words,
        F.sum(weight).over(global_window) - capped_weight,
    )
    uncapped_target = F.coalesce(
        F.max("level").over(global_window) * weight, F.lit(0.0)
    )
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn(
            "weight", F.greatest(weights(F.col("source")).cast("double"), F.lit(0.0))
        )
        .withColumn("level", F.when(weight > 0, words_per_weight))
        .select(
            "source",
            "source_size",
            F.least(cap.cast("double"), uncapped_target).alias("target"),
        )
    )


def _compute_sampling_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Compute each source's full `passes` and the hash `threshold` for sampling an extra copy."""
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # `boundary` is the hash prefix of the bucket where the budget is exhausted, and `budget`
    # is the number of words still to sample from that bucket.
    search_state = store(
        targets.withColumns(
            {
                "passes": passes,
                "budget": F.col("target") - passes * F.col("source_size"),
                "boundary": F.lit(0).cast("long"),
            }
        )
    )
    suffix_bits = _SAMPLE_HASH_BITS
    while True:
        next_suffix_bits = max(suffix_bits - bucket_bits, 0)
        search_state = store(
            _refine_boundary_buckets(sizes, search_state, suffix_bits, next_suffix_bits)
        )
        suffix_bits = next_suffix_bits
        if search_state.filter("lowest < highest").isEmpty():
            break
    include_boundary = (2 * F.col("budget") > F.col("words")).cast("long")
    threshold = (F.col("lowest") + include_boundary).alias("threshold")
    return search_state.select("source", "source_size", "target", "passes", threshold)


def _refine_boundary_buckets(
    sizes: DataFrame, search_state: DataFrame, suffix_bits: int, next_suffix_bits: int
) -> DataFrame:
    """Split each source's boundary bucket and find the sub-bucket that exhausts the budget."""
    search_state = search_state.select(
        "source", "source_size", "target", "passes", "budget", "boundary"
    )
    histogram = (
        join_null_safe(sizes, search_state.select("source", "boundary"), ["source"])
        .filter(F.shiftright("draw", suffix_bits) == F.col("boundary"))
        .groupBy("source", F.shiftright("draw", next_suffix_bits).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    bucket_window = Window.partitionBy("source").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - F.col("words")
    return (
        join_null_safe(histogram, search_state, ["source"])
        .withColumn("budget", F.greatest("budget", F.lit(0.0)) - preceding_words)
        .filter("budget >= 0")
        .withColumn("boundary", F.max("bucket").over(Window.partitionBy("source")))
        .filter("bucket = boundary")
    )
