from collections import Counter

import pytest

from tarnhouse.llm import mixing
from tests.llm.oracle import assert_has_sql_rows, assert_no_python_or_cartesian
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    split_words,
)

SOURCES = ["big"] * 7 + ["mid"] * 2 + [None]
ROWS = [
    (n, generate_text(n, 5 + n % 20), "en", SOURCES[n % 10]) for n in range(100, 700)
]
ROWS += [(20, generate_text("tiny", 10), "en", "tiny"), (21, "", "en", "wordless")]


def assert_near_targets(plan_pdf):
    for _, rows in plan_pdf.groupby("source", dropna=False):
        assert (
            abs(rows.taken.sum() - rows.target.iloc[0]) <= rows["size"].max() / 2 + 1e-6
        )
        copies = rows.copies[rows["size"] > 0]
        assert copies.empty or copies.max() - copies.min() <= 1 and copies.max() <= 3


def test_sample_matches_reference_sql_and_meets_targets(spark, sample_dir, capsys):
    plan_df = mixing.document_source_mix(spark, sample_dir)
    assert_has_sql_rows(plan_df, mixing.SOURCE_TARGETS_SQL, sample_dir)
    assert_near_targets(plan_df.toPandas())
    assert_no_python_or_cartesian(plan_df, capsys)


def test_redistributes_excess_budget_from_capped_sources_by_weight(spark):
    # Weights cycle over sources in code point order: big 1, mid 2, tiny 3, wordless 1, null 2.
    plan_pdf = mixing.plan_mix(
        make_documents_df(spark, ROWS), mixing.cycling_weights(1, 2, 3)
    ).toPandas()
    sources = plan_pdf.fillna({"source": "null"}).groupby("source").first()
    remaining_budget = (
        plan_pdf["size"].sum() - 3 * sources.source_size[["tiny", "null"]].sum()
    )
    expected = {
        "big": remaining_budget / 3,
        "mid": remaining_budget * 2 / 3,
        "tiny": 30,
        "wordless": 0,
    }
    expected["null"] = 3 * sources.source_size["null"]
    assert sources.target.to_dict() == pytest.approx(expected)
    assert_near_targets(plan_pdf)


def test_samples_are_nested_and_independent_of_bucketing_and_partitioning(spark):
    documents_df = make_documents_df(spark, ROWS)
    weights = mixing.named_weights({"big": 1, "mid": 1})

    def get_copy_counts(df, **options):
        return dict(
            mixing.plan_mix(df, weights, **options).select("doc_id", "copies").collect()
        )

    small_mix = get_copy_counts(documents_df, share=0.2)
    large_mix = get_copy_counts(documents_df, share=0.3)
    assert small_mix == get_copy_counts(
        documents_df.repartition(5), share=0.2, bucket_bits=4
    )
    assert small_mix != large_mix and all(
        small_mix[doc_id] <= large_mix[doc_id] for doc_id in small_mix
    )
    assert not any(large_mix[row[0]] for row in ROWS if row[3] not in ("big", "mid"))


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        (*row, None, [None, "a", "b"][len(row[1] or "") % 3]) for row in EDGE_CASE_TEXTS
    ]
    documents_df = make_documents_df(spark, rows)
    weights = mixing.cycling_weights(1, 2, 3)
    plan_rows = mixing.plan_mix(documents_df, weights).collect()
    assert Counter((r.doc_id, r.size) for r in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text in EDGE_CASE_TEXTS
    )
    mixed_df = mixing.mix(documents_df, weights)
    assert mixed_df.columns == documents_df.columns
    expected_counts = Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.plan_mix(
            make_documents_df(spark, []), mixing.cycling_weights(1)
        ).collect()
        == []
    )
