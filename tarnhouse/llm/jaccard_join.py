"""Exact Jaccard self-join on word n-grams, using prefix trees over globally ordered sets.

1. Deduplicate identical sets. Prune sets whose smallest hashes include too many unique ones to
   reach the threshold, which only requires counting a small fraction of all n-grams.
2. Count the n-grams of the remaining sets and order them globally by ascending frequency.
3. Apply prefix filtering: similar sets share a token in their prefixes. `linking` groups these
   candidates into bounded blocks, where a trie is searched with remaining-length bounds.

No step introduces false negatives. N-grams are compared by hashes of at least 56 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm import arrays
from tarnhouse.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    select_key_and_text,
    load,
    select_kept_documents,
)
from tarnhouse.llm.hot_keys import join_salted
from tarnhouse.llm.linking import Block, Matcher, link_components
from tarnhouse.llm.prefix_tree import Node, OrderedSet, find_similar_members
from tarnhouse.llm.steps import hint_shuffle_hash, store, materialize_result

_HASH_BITS = 56
_BLOCK_TOKENS = 2_000_000

JACCARD_COMPONENTS_SQL = r"""
with recursive split as (
    select doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') as words
    from documents),
words as (
    select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place, len(words) as n
    from split),
shingles as (
    select distinct doc_id,
           concat_ws(' ', word, lead(word) over text, lead(word, 2) over text) as shingle
    from words window text as (partition by doc_id order by place)
    qualify place <= greatest(n - 2, 1)),
sizes as (
    select doc_id, count(shingle) as n from documents left join shingles using (doc_id)
    group by doc_id),
shared as (
    select a.doc_id as a, b.doc_id as b, count(*) as n
    from shingles a join shingles b using (shingle) group by all),
links as (
    select a, b from shared join sizes x on a = x.doc_id join sizes y on b = y.doc_id
    where 100 * shared.n >= 90 * (x.n + y.n - shared.n)),
reach(doc_id, other) as (
    select doc_id, doc_id from documents
    union select doc_id, b from reach join links on other = a)
select doc_id, n as n_shingles, min(other) as component_id
from sizes join reach using (doc_id) group by all
"""


def jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    sets_per_block: int = 256,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns `doc_id`, `n_shingles`, `component_id`, `component_size`, `kept` and `document` per row.

    Each document is represented by its distinct shingles of `width` words, with A-Z lowercased; a
    shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    `threshold`. `component_id` is the smallest id in the component, and `kept` marks one row with
    that id. `sets_per_block` roughly limits the sets in one trie and does not affect the result.

    A null or wordless text has no shingles, matches nothing and is kept. Null ids sort last.
    Duplicate rows are all returned and are linked like any other duplicates. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1")
    min_similarity = Fraction(threshold).limit_denominator(10_000)

    def build_components() -> DataFrame:
        texts = select_key_and_text(documents)
        profiles = store(_build_set_profiles(texts, width, min_similarity))
        candidates = hint_shuffle_hash(
            store(_filter_candidate_sets(profiles, min_similarity))
        )
        sets = store(
            _build_full_shingle_sets(
                texts.join(candidates, "document").dropDuplicates(["item"]), width
            )
        )
        items = store(_order_tokens_by_frequency(sets, min_similarity, sets_per_block))
        return _map_components_to_documents(
            profiles, link_components(items, _trie_matcher(min_similarity))
        )

    return materialize_result(documents.sparkSession, build_components)


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, per component found by `jaccard_components`."""
    return select_kept_documents(
        documents, jaccard_components(documents, width, threshold)
    )


def document_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a similarity threshold of 0.9."""
    documents = load(spark, data_dir, "documents")
    return jaccard_components(documents, width=3, threshold=0.9).drop("document")


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    words, offsets = arrays.word_hashes(pc.ascii_lower(texts))
    shingles, offsets = arrays.shingle_hashes(words, offsets, width)
    return [
        arrays.sorted_set(hashes)
        for hashes in arrays.split_by_offsets(shingles.view(np.int64), offsets)
    ]


def _to_arrow_array(sets: list[np.ndarray]) -> pa.Array:
    return arrays.to_list_array(
        np.concatenate(sets), arrays.lengths_to_offsets([len(s) for s in sets])
    )


def _min_overlap(threshold: Fraction, size: Column) -> Column:
    """Compute `ceil(threshold * size)` using integer arithmetic."""
    scaled = size * threshold.numerator + threshold.denominator - 1
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def _max_missing_tokens(threshold: Fraction, size: Column) -> Column:
    """Return a set's slack: how many of its tokens another can lack and still meet `threshold`."""
    return size - _min_overlap(threshold, size)


def _build_set_profiles(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each shingle set's `size`, `digest` and `head` (2 * slack + 1 smallest hashes)."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            sets = _shingle_sets(chunk["text"], width)
            sizes = np.array([len(tokens) for tokens in sets])
            slacks = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            prefixes = [
                tokens[: 2 * slack + 1] for tokens, slack in zip(sets, slacks.tolist())
            ]
            digests = pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary())
            yield pa.record_batch(
                [chunk["document"], sizes, digests, _to_arrow_array(prefixes)],
                ["document", "size", "digest", "head"],
            )

    schema = (
        f"document {DOCUMENT_KEY_TYPE}, size bigint, digest binary, head array<bigint>"
    )
    return texts.mapInArrow(profile_batches, schema).withColumn(
        "item", F.monotonically_increasing_id()
    )


def _filter_candidate_sets(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one `item` and its `document` for each distinct set that could match another.

    The j-th smallest token shared by two similar sets is among the first j + slack tokens of each.
    Both `head` prefixes therefore contain the first slack + 1 shared tokens, using the smaller
    set's slack.
    """
    representatives = (
        profiles.filter("size > 0").groupBy("digest").agg(F.min("item").alias("item"))
    )
    distinct_profiles = profiles.join(
        hint_shuffle_hash(representatives), "item", "left_semi"
    )
    unshared_counts = (
        distinct_profiles.select("item", F.explode("head").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("holders"), F.min("item").alias("item"))
        .filter("holders = 1")
        .groupBy("item")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    min_match_size = _min_overlap(threshold, size)
    required_overlap = F.least(
        min_match_size, _max_missing_tokens(threshold, min_match_size) + 1
    )
    prefix_length = F.least(size, 2 * _max_missing_tokens(threshold, size) + 1)
    return (
        distinct_profiles.join(hint_shuffle_hash(unshared_counts), "item", "left")
        .filter(prefix_length - F.coalesce("unshared", F.lit(0)) >= required_overlap)
        .select("item", "document")
    )


def _build_full_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.chunk_text_batches(batches):
            tokens = _to_arrow_array(_shingle_sets(chunk["text"], width))
            sizes = tokens.value_lengths().cast(pa.int64())
            yield pa.record_batch(
                [chunk["item"], sizes, tokens], ["item", "size", "tokens"]
            )

    schema = "item bigint, size bigint, tokens array<bigint>"
    return texts.select("item", "text").mapInArrow(shingle_batches, schema)


def _order_tokens_by_frequency(
    sets: DataFrame, threshold: Fraction, sets_per_block: int
) -> DataFrame:
    """Build items for `link_components`, encoding each token's log frequency in its leading bits.

    Tokens unique to one set would sort first and match nothing, so they only count toward its
    size. Any match shares one of a set's first slack + 1 tokens. A match of equal or greater size
    needs a larger overlap, so it shares a token in an even shorter prefix, which is the one indexed.
    """
    postings = sets.select("item", F.explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").count().filter("count > 1")
    log_frequencies = store(
        token_counts.select("token", F.floor(2 * F.log2("count")).alias("rarity"))
    )

    def extract_hash(token: Column) -> Column:
        return token.bitwiseAND((1 << _HASH_BITS) - 1)

    ranked_token = F.shiftleft("rarity", _HASH_BITS) + F.shiftrightunsigned(
        "token", 64 - _HASH_BITS
    )
    size = F.col("size")
    shared_count = F.size("tokens")

    def prefix_length(overlap_ratio: Fraction) -> Column:
        return (shared_count - _min_overlap(overlap_ratio, size) + 1).cast("int")

    return (
        join_salted(postings, log_frequencies, "token", salt="item")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list(ranked_token)).alias("tokens"))
        .join(sets.select("item", "size"), "item")
        .filter(prefix_length(threshold) > 0)
        .select(
            "item",
            F.struct("size", "tokens").alias("payload"),
            F.least(
                F.greatest(shared_count / _BLOCK_TOKENS, F.lit(1 / sets_per_block)),
                F.lit(1),
            ).alias("load"),
            F.array_min(F.transform("tokens", extract_hash)).alias("home"),
            F.slice("tokens", 1, prefix_length(threshold)).alias("keys"),
            prefix_length(2 * threshold / (1 + threshold)).alias("n_indexed"),
        )
    )


def _trie_matcher(threshold: Fraction) -> Matcher:
    def unpack(payloads: pa.Array) -> list[OrderedSet]:
        sizes, tokens = payloads.flatten()
        token_arrays = arrays.split_by_offsets(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()
        )
        return list(map(OrderedSet, sizes.to_pylist(), token_arrays))

    def link(block: Block) -> None:
        sets, labels = block.payloads, block.labels
        root = Node(sets, block.targets.tolist())
        for probe in block.probes.tolist():

            def has_other_component(members: np.ndarray, probe: int = probe) -> bool:
                return (labels[members] != labels[probe]).any()

            for member in find_similar_members(
                root, sets, sets[probe], threshold, has_other_component
            ):
                block.unite(member, probe)

    return Matcher(unpack, link)


def _map_components_to_documents(
    profiles: DataFrame, components: DataFrame
) -> DataFrame:
    """Map the components of distinct sets back to all rows, salting the joins to handle skew."""
    components_by_digest = components.join(profiles, "item").select(
        "digest", "component"
    )
    # Sets pruned before the join are grouped with their exact duplicates, unless they are empty.
    empty_set_id = F.when(F.col("size") == 0, F.col("item"))
    group_key = F.struct(
        F.coalesce("component", empty_set_id),
        F.when(F.isnull("component"), F.col("digest")),
    )
    rows = join_salted(
        profiles.drop("head"), components_by_digest, "digest", salt="item", how="left"
    )
    rows = store(rows.select("document", "size", "item", group_key.alias("group")))
    groups = rows.groupBy("group").agg(
        F.min(F.struct("document", "item")).alias("first"),
        F.count("*").alias("component_size"),
    )
    return join_salted(rows, groups, "group", salt="item").select(
        F.col("document.doc_id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.col("first.document.doc_id").alias("component_id"),
        "component_size",
        (F.col("item") == F.col("first.item")).alias("kept"),
        "document",
    )
