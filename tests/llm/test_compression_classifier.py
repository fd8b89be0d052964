import zlib

import pytest
from pyspark.sql import functions as F

from tarnhouse.llm import compression_classifier as classifier
from tarnhouse.llm.corpus import load
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample_dir):
    scores_df = classifier.document_quality_scores(spark, large_sample_dir)
    pdf = scores_df.join(load(spark, large_sample_dir, "labels"), "doc_id").toPandas()
    assert list(pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 4 == 2 for i in pdf.doc_id
    ]
    assert (pdf.predicted == (pdf.score >= 0.7)).all()
    held_out = pdf[pdf.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
    assert held_out.score.mean() == pytest.approx(held_out.quality.mean(), abs=0.02)


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, tmp_path
):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    flipped = F.when(is_held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    labels_df = load(spark, sample_dir, "labels").withColumn("quality", flipped)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(classifier.document_quality_scores(spark, d) for d in (tmp_path, sample_dir))
    )


def test_noisy_suffix_lowers_long_document_score(spark):
    def generate_noise(seed, count):
        return generate_text(seed, count).upper().replace(" ", "!! ")

    rows = [
        (n, generate_text(n, 80) if n % 2 else generate_noise(n, 80))
        for n in range(200)
    ]
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    model = classifier.fit_classifier(
        make_documents_df(spark, rows), labels_df, max_per_class=60
    )
    prefix = generate_text("start", 2000)
    documents_df = make_documents_df(
        spark, [(1, prefix), (2, f"{prefix} {generate_noise('end', 50_000)}")]
    )
    clean, noisy = sorted(classifier.score_documents(documents_df, model).collect())
    assert clean.score > noisy.score


@pytest.mark.parametrize(
    "labels",
    [[], [(7, 1)], [(1, 0), (2, 1)], [(7, 1), (8, 0), (8, 0), (9, None), (None, 1)]],
)
def test_scores_edge_case_documents_with_degenerate_labels(spark, labels):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = classifier.fit_classifier(documents_df, make_labels_df(spark, labels))
    scored = classifier.score_documents(documents_df, model).collect()
    assert len(scored) == len(EDGE_CASE_TEXTS)
    assert all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1, 2)}) == 1
    assert len({row.score for row in scored if row.doc_id in (8, 9)}) == 1


def test_empty_input_returns_no_rows(spark):
    documents_df = make_documents_df(spark, [])
    model = classifier.fit_classifier(documents_df, make_labels_df(spark, [(1, 1)]))
    assert classifier.score_documents(documents_df, model).collect() == []
