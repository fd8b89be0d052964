import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnhouse.llm import packing, packing_plan
from tarnhouse.llm.corpus import load, tokenizer_path
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    generate_fuzz_texts,
)


def reference_token_ids(rows, tokenizer_name=packing.DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]


def expected_pieces(rows, capacity):
    for doc_id, token_ids in reference_token_ids(rows):
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def assert_packed(packed_df, rows, capacity):
    """Assert that pieces are correct and packed contiguously. Return total capacity / token count."""
    pieces = collect_rows(packed_df)
    assert_same_rows([piece[:5] for piece in pieces], expected_pieces(rows, capacity))
    sequence_lengths = Counter()
    for *_, length, _, sequence_id, offset in sorted(
        pieces, key=lambda piece: piece[5:]
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) / (sequence_lengths.total() / capacity)


def test_sample_packing_is_within_one_percent_of_optimal(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert assert_packed(packing.document_packing(spark, sample_dir), rows, 2048) < 1.01


def test_packs_edge_cases_and_skewed_lengths(spark):
    rows = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(3000)
        + [(n, "the" + " the" * 30) for n in range(2000)]
    )
    tokenizer_file = tokenizer_path(packing.DEFAULT_TOKENIZER)
    assert_packed(
        packing.pack_documents(
            make_documents_df(spark, rows), tokenizer_file, capacity=32
        ),
        rows,
        32,
    )


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_packed_sequences_preserve_document_token_ids(spark, name):
    rows = [(n, generate_text(n, n % 9)) for n in range(60)]
    sequences_df = packing.build_packed_sequences(
        make_documents_df(spark, rows), tokenizer_path(name), capacity=64
    )
    actual = [
        (doc_id, token_ids.tolist())
        for row in sequences_df.collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(row.ids, np.cumsum(row.lengths))
        )
    ]
    assert sorted(actual) == reference_token_ids(rows, name)


@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=24))
def test_plan_preserves_piece_counts(counts):
    planned_counts = Counter()
    for configuration, num_sequences in packing_plan.plan_sequences(
        np.array([0, *counts])
    ).items():
        assert sum(length * count for length, count in configuration) <= len(counts)
        planned_counts.update(
            {length: count * num_sequences for length, count in configuration}
        )
    assert planned_counts == Counter(dict(enumerate(counts, 1)))


@given(st.lists(st.integers(1, 30), min_size=7, max_size=7))
def test_knapsack_finds_max_price_configuration(values):
    prices = np.array([0.0, *values])
    lengths = np.arange(1, 8)
    configuration = packing_plan.find_max_price_configuration(
        prices, lengths, np.full(8, 2)
    )
    candidates = np.array(list(product(range(3), repeat=7)))
    max_price = (candidates[candidates @ lengths <= 7] @ prices[1:]).max()
    assert sum(prices[length] * count for length, count in configuration) == max_price


def test_plan_is_near_optimal_for_medium_lengths_where_greedy_fails():
    lengths = np.random.default_rng(1).integers(400, 900, 100_000)
    plan = packing_plan.plan_sequences(np.bincount(lengths, minlength=2049))
    assert sum(plan.values()) < 1.01 * lengths.sum() / 2048


def test_empty_input_returns_no_rows(spark):
    tokenizer_file = tokenizer_path(packing.DEFAULT_TOKENIZER)
    assert (
        packing.pack_documents(make_documents_df(spark, []), tokenizer_file).collect()
        == []
    )
