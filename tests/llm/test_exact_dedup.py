import hashlib
import re
from collections import defaultdict

import pytest

from tarnhouse.llm import exact_dedup
from tests.compare import assert_same_rows
from tests.llm.oracle import assert_has_sql_rows, assert_no_python_or_cartesian
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, id_order, generate_text


def expected_rows(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        ids_by_digest[hashlib.sha256(normalized.encode()).hexdigest()].append(doc_id)
    return [
        (doc_id, min(ids, key=id_order), len(ids), rank == 0, digest)
        for digest, ids in ids_by_digest.items()
        for rank, doc_id in enumerate(sorted(ids, key=id_order))
    ]


def test_sample_matches_reference_sql(spark, sample_dir, capsys):
    result = exact_dedup.document_exact_duplicates(spark, sample_dir)
    assert_has_sql_rows(result, exact_dedup.EXACT_DUPLICATES_SQL, sample_dir)
    assert_no_python_or_cartesian(result, capsys)


@pytest.mark.parametrize("partitions, fan_in", [(1, 16), (7, 2)])
def test_tree_merge_handles_edge_cases_and_hot_key(spark, partitions, fan_in):
    rows = EDGE_CASE_TEXTS + [
        (100 + n, "hot\ttext" if n % 3 else generate_text(n % 40, 3))
        for n in range(300)
    ]
    rows += [(50, "hot \n text"), (51, " hot text"), (52, "Hot text")]
    documents_df = make_documents_df(spark, rows).repartition(partitions)
    result = exact_dedup.find_exact_duplicates(
        documents_df, fan_in=fan_in, run_length=32
    )
    assert_same_rows(result.drop("document"), expected_rows(rows))


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    deduped_df = exact_dedup.drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id"),
        [r[:1] for r in expected_rows(EDGE_CASE_TEXTS) if r[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    )
