import random
import re
from collections import defaultdict

import pytest

from tarnhouse.llm import repeated_passages
from tarnhouse.llm.corpus import WORD_PATTERN, load
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    id_order,
    generate_text,
    split_words,
)


def expected_rows(rows, ngram_size):
    def hash_ngrams(text):
        words = split_words(text)
        return [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]

    docs_by_hash = defaultdict(set)
    for doc_id, text in rows:
        for ngram_hash in hash_ngrams(text):
            docs_by_hash[ngram_hash].add(id_order(doc_id))
    for doc_id, text in rows:
        repeated, removed = set(), set()
        for i, ngram_hash in enumerate(hash_ngrams(text)):
            if len(docs_by_hash[ngram_hash]) > 1:
                repeated.update(range(i, i + ngram_size))
            if min(docs_by_hash[ngram_hash]) < id_order(doc_id):
                removed.update(range(i, i + ngram_size))
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        prefix, *parts = re.split(f"({WORD_PATTERN})", text or "")
        deduped_text = prefix + "".join(
            part for i, part in enumerate(parts) if i // 2 not in removed
        )
        spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
        yield doc_id, len(parts) // 2, len(repeated), len(removed), spans, deduped_text


def test_sample_dedup_matches_brute_force(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    result = repeated_passages.document_passage_dedup(spark, sample_dir)
    assert_same_rows(result, expected_rows(rows, 50))


@pytest.mark.parametrize("part_size", [3, 50_000])
def test_deduplicates_edge_cases_and_frequent_passage_across_part_sizes(
    spark, part_size
):
    rng = random.Random(4)
    shared_words = generate_text("hot", 90).split()
    rows = EDGE_CASE_TEXTS + [
        (12, "la\n" * 55 + "end"),
        (13, f"x {generate_text('short', 49)} y"),
    ]
    rows += [
        (14, generate_text("short", 49)),
        (15, generate_text("just", 50)),
        (16, f" {generate_text('just', 50)}\n"),
    ]
    for n in range(100, 220):
        passage = rng.choice([" ", "\n", " \t"]).join(
            shared_words[rng.randrange(25) : rng.randrange(65, 91)]
        )
        rows.append(
            (n, f"{generate_text(n % 50, n % 7)} {passage} {generate_text(-n, n % 40)}")
        )
    result = repeated_passages.dedup_passages(
        make_documents_df(spark, rows), part_size=part_size
    )
    assert_same_rows(result, expected_rows(rows, 50))


@pytest.mark.parametrize("anchor_words, part_size", [(2, 10), (4, 50_000), (12, 2)])
def test_deduplicates_overlapping_matches_with_two_word_vocabulary(
    spark, many_small_tasks, anchor_words, part_size
):
    rng = random.Random(anchor_words)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(50)))) for n in range(80)]
    result = repeated_passages.dedup_passages(
        make_documents_df(spark, rows), 12, anchor_words, part_size
    )
    assert_same_rows(result, expected_rows(rows, 12))


def test_empty_input_returns_no_rows(spark):
    assert (
        repeated_passages.dedup_passages(make_documents_df(spark, [])).collect() == []
    )
