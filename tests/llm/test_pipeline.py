import pytest

import corpus_pipeline
from tarnhouse.llm.steps import store
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    mutate_text,
    make_labels_df,
    generate_text,
)


@pytest.fixture
def folder(spark, tmp_path):
    make_labels_df(spark, [(7, 1), (11, 0), (None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    original = generate_text("original", 200)
    rows = EDGE_CASE_TEXTS + [
        (20, original, "en", "a"),
        (21, original.replace(" ", "\n"), "en", "b"),
        (22, mutate_text(original, 1, 2), "en", "b"),
        (23, mutate_text(original, 2, 30), "en", "b"),
    ]
    df = make_documents_df(spark, rows)
    input_columns, ids_by_stage = df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert df.columns == input_columns
        df = store(stage(spark, df, folder))
        first_pieces_df = df.filter("piece = 0") if "piece" in df.columns else df
        ids_by_stage.append(
            sorted(
                row.doc_id or 0 for row in first_pieces_df.select("doc_id").collect()
            )
        )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = ids_by_stage
    assert filtered_ids == [0, 0, 7, 8, 8, 9, 10, 10, 20, 21, 22, 23]
    assert exact_dedup_ids == [0, 7, 8, 10, 10, 20, 22, 23]
    assert near_dedup_ids == [0, 7, 8, 10, 10, 20, 23]
    assert mixed_ids.count(20) == mixed_ids.count(23) == 3 and set(mixed_ids) <= set(
        near_dedup_ids
    )
    assert packed_ids == mixed_ids


def test_pipeline_handles_empty_corpus(spark, folder):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []
