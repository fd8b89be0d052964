import random
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tarnhouse.llm import jaccard_join
from tarnhouse.llm.prefix_tree import Node, OrderedSet, find_similar_members
from tests.compare import assert_same_rows, collect_rows
from tests.llm.oracle import assert_has_sql_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    mutate_text,
    id_order,
    generate_text,
    split_words,
)


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def expected_rows(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    labels = brute_force_components(
        shingle_sets, lambda a, b: a and 100 * len(a & b) >= percent * len(a | b)
    )
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            row[0] for row, other_label in zip(rows, labels) if other_label == label
        ]
        yield doc_id, len(doc_shingles), min(member_ids, key=id_order), len(member_ids)


def make_near_duplicate_texts():
    """Build variants of one text above and below the threshold, a transitive chain, and borderline matches."""
    rng = random.Random(5)
    base = generate_text("star", 150)
    chain = generate_text("chain", 400).split()
    texts = [mutate_text(base, n, rng.choice([1, 1, 2, 3, 5])) for n in range(150)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 4)]
    texts += [
        " ".join(generate_text("edge", 60).split()[:count])
        for count in (11, 12, 20, 24, 44, 54)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(120)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, n)}" for n in range(1, 40)
    ]
    return list(zip(rng.sample(range(100, 1000), len(texts)), texts))


def test_sample_matches_reference_sql(spark, sample_dir):
    result = jaccard_join.document_jaccard_components(spark, sample_dir)
    assert_has_sql_rows(result, jaccard_join.JACCARD_COMPONENTS_SQL, sample_dir)


@pytest.mark.parametrize("width, percent, block_sets", [(3, 90, 256), (5, 80, 3)])
def test_components_match_brute_force_across_block_sizes(
    spark, width, percent, block_sets
):
    rows = EDGE_CASE_TEXTS + make_near_duplicate_texts()
    documents_df = make_documents_df(spark, rows)
    actual = collect_rows(
        jaccard_join.jaccard_components(documents_df, width, percent / 100, block_sets)
    )
    assert_same_rows([row[:4] for row in actual], expected_rows(rows, width, percent))
    canonical_rows = [row for row in actual if row[4]]
    assert all(row[0] == row[2] for row in canonical_rows) and sum(
        row[3] for row in canonical_rows
    ) == len(rows)


@given(
    st.lists(st.frozensets(st.integers(0, 9), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_trie_similarity_search_matches_brute_force(token_sets, threshold_tenths):
    # Every third set has one extra token that no other set shares.
    sets = [
        OrderedSet(len(s) + (n % 3 == 1), np.array(sorted(s)))
        for n, s in enumerate(token_sets)
    ]
    root = Node(sets, list(range(len(sets))))
    matches = find_similar_members(
        root, sets, sets[0], Fraction(threshold_tenths, 10), lambda members: True
    )
    overlaps = [len(token_sets[0] & other) for other in token_sets]
    assert sorted(matches) == [
        n
        for n, overlap in enumerate(overlaps)
        if 10 * overlap >= threshold_tenths * (sets[0].size + sets[n].size - overlap)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join.jaccard_components(make_documents_df(spark, [])).collect() == []
