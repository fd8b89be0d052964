import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate
from math import comb

from pyspark.sql import functions as F

from tarnhouse.llm import quality_rules
from tarnhouse.llm.corpus import load
from tarnhouse.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.oracle import assert_has_sql_rows, assert_no_python_or_cartesian
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
    split_words,
)


def expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_chars = sum(map(len, words))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        n_duplicate_lines,
        n_repeat_words,
        failed,
        not failed,
    )


def test_sample_matches_reference_sql_and_labels(spark, sample_dir, capsys):
    verdicts_df = quality_rules.document_quality_verdicts(spark, sample_dir)
    assert_has_sql_rows(verdicts_df, quality_rules.BASE_MEASURES_SQL, sample_dir)
    assert_no_python_or_cartesian(verdicts_df, capsys)
    labeled_pdf = verdicts_df.join(
        load(spark, sample_dir, "labels"), "doc_id"
    ).toPandas()
    assert not labeled_pdf.kept[labeled_pdf.base_failed].any()
    assert (
        labeled_pdf.kept[~labeled_pdf.base_failed & (labeled_pdf.quality == 1)].mean()
        > 0.98
    )
    assert (
        labeled_pdf.kept[
            (labeled_pdf.quality == 0) & (labeled_pdf.stratum == "en")
        ].mean()
        < 0.1
    )


def test_edge_cases_fall_back_to_base_rules_without_usable_labels(spark):
    repeated_text = generate_text("half", 25)
    rows = EDGE_CASE_TEXTS + [
        (20, "a b c x a b c d\n<a>\n \n \n<a>\n<a> "),
        (21, f"{repeated_text} {generate_text('rest', 50)} {repeated_text}"),
        (22, f"{repeated_text} {generate_text('rest', 49)} {repeated_text}"),
    ]
    labels_df = make_labels_df(spark, [(None, 1), (8, None), (9, 0), (9, 1)])
    verdicts_df = quality_rules.evaluate_quality(
        make_documents_df(spark, rows), labels_df
    )
    assert_same_rows(
        verdicts_df.select(verdicts_df.columns[:8]),
        [expected_base_metrics(*row) for row in rows],
    )


def test_threshold_applies_only_to_strata_validated_on_holdout(spark):
    def generate_suffixed_text(seed, suffix):
        return " ".join(
            word.ljust(12, "o") + suffix for word in generate_text(seed, 60).split()
        )

    rows, labels = [], []
    # High-quality "code" has as many symbols as low-quality prose; "rare" has too few labels to validate.
    for lang, count, suffix, quality in [
        ("en", 300, "", 1),
        ("en", 1200, "#", 0),
        ("code", 160, "#", 1),
        ("rare", 10, "", 1),
        ("rare", 10, "#", 0),
    ]:
        for doc_id in range(len(rows), len(rows) + count):
            rows.append((doc_id, generate_suffixed_text(doc_id, suffix), lang))
            labels.append((doc_id, quality))
    documents_df = make_documents_df(spark, rows)
    filtered_df = quality_rules.drop_low_quality(
        documents_df, make_labels_df(spark, labels)
    )
    assert filtered_df.columns == documents_df.columns
    assert dict(filtered_df.groupBy("lang").count().collect()) == {
        "en": 300,
        "code": 160,
        "rare": 20,
    }


def test_allowed_failures_match_exact_binomial_tail(spark):
    def compute_allowed_failures(n):
        rate = Fraction(1, 20)
        terms = (
            comb(n, k) * rate**k * (1 - rate) ** (n - k) for k in range(n // 10 + 1)
        )
        return sum(tail <= Fraction(1, 80) for tail in accumulate(terms)) - 1

    sample_sizes = [0, 1, 85, 86, 200, 1000, 3000]
    trials_df = create_local_dataframe(spark, [(n,) for n in sample_sizes], "n bigint")
    result = trials_df.select(
        "n", quality_rules.allowed_failures(F.col("n"), 0.05, 1 / 80)
    )
    assert_same_rows(result, [(n, compute_allowed_failures(n)) for n in sample_sizes])


def test_empty_input_returns_no_rows(spark):
    verdicts_df = quality_rules.evaluate_quality(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert verdicts_df.collect() == []


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct trigrams, about ten pairs collide on a 32-bit hash.
    text = " ".join(f"w{n}" for n in range(300_000))
    metrics_df = quality_rules.compute_text_metrics(
        make_documents_df(spark, [(1, f"{text} w7 w8 w9")]), "lang"
    )
    assert metrics_df.first().n_repeat_words == 6
