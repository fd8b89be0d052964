import random

import numpy as np
import pyarrow as pa
import pytest

from tarnhouse.llm import fuzzy_lines, minhash
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_df,
    mutate_text,
    id_order,
    generate_text,
    split_words,
)


def shingles(line):
    return {line[i : i + 5] for i in range(max(len(line) - 4, 1))}


def expected_rows(rows):
    documents = sorted(
        {(i, text or "") for i, text in rows}, key=lambda row: id_order(row[0])
    )
    line_records = [
        (document, line_no, shingles(line))
        for document in documents
        for line_no, line in enumerate(document[1].split("\n"))
        if split_words(line)
    ]

    def is_near_duplicate(a, b):
        intersection_size = len(a[2] & b[2])
        return 5 * intersection_size >= 4 * (len(a[2]) + len(b[2]) - intersection_size)

    component_ids = brute_force_components(line_records, is_near_duplicate)
    duplicates = {
        record[:2] for i, record in enumerate(line_records) if component_ids[i] != i
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        removed = [
            n for n in range(len(lines)) if ((doc_id, text or ""), n) in duplicates
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, sum(bool(split_words(line)) for line in lines), len(
            removed
        ), removed, deduped_text


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    chain_text = generate_text("chain", 120)
    lines = [
        mutate_text(generate_text(n % 12, 25), n, rng.choice([0, 1, 1, 2, 4]))
        for n in range(300)
    ]
    lines += [f"{generate_text('notice', 12)} {n}" for n in range(150)]
    lines += [chain_text[start : start + 200] for start in range(0, 600, 15)]
    lines += ["", " ", "ab", "ab", "abc", "abcdefgh", "abcdefghi", "é梦\U0001f600"] * 3
    rng.shuffle(lines)
    rows = EDGE_CASE_TEXTS + [(100 + n, "\n".join(lines[n::90])) for n in range(90)]
    # Many short LSH bands make false negatives negligible; small blocks split the large group.
    result = fuzzy_lines.dedup_lines(
        make_documents_df(spark, rows), bands=64, band_rows=4, block_lines=32
    )
    assert_same_rows(result, expected_rows(rows))


def test_finds_duplicates_within_batch_and_across_tasks(spark, many_small_tasks):
    def make_text(n):
        return "\n".join(
            generate_text(seed, 20)
            for seed in (n, "everywhere", ("pair", n % 30), n, -n - 1)
        )

    rows = [(n, make_text(n)) for n in range(60)]
    result = fuzzy_lines.dedup_lines(make_documents_df(spark, rows).repartition(5))
    assert_same_rows(result, expected_rows(rows))


def test_sample_output_has_no_duplicate_lines(spark, sample_dir):
    result = fuzzy_lines.document_line_dedup(spark, sample_dir).toPandas()
    lines = [
        line for text in result.text for line in text.split("\n") if split_words(line)
    ]
    assert (
        len(set(lines)) == len(lines) == (result.n_lines - result.n_removed_lines).sum()
    )
    assert 0.7 < len(lines) / result.n_lines.sum() < 0.9


@pytest.mark.parametrize("length", [14, 44, 304, 2004])
def test_lsh_bands_match_pairs_at_threshold_without_false_positives(length):
    rng = random.Random(length)
    originals = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=length))
        for _ in range(1000)
    ]
    truncated = [line[: (length - 4) * 4 // 5 + 4] for line in originals]
    a, b = (
        minhash.compute_signatures(*minhash.character_shingles(pa.array(s), 5), 192)
        for s in (originals, truncated)
    )
    assert (a == b).mean() == pytest.approx(0.8, abs=0.01)
    a = minhash.band_keys(a, 24)
    b = minhash.band_keys(b, 24)
    assert (a == b).any(0).mean() > 0.96
    assert len(np.unique(a)) == a.size


def test_empty_input_returns_no_rows(spark):
    assert fuzzy_lines.dedup_lines(make_documents_df(spark, [])).collect() == []
