import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from tarnhouse.llm import segments, token_counts
from tarnhouse.llm.corpus import load, tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_fuzz_texts

MODEL = "piece_bpe_32k.model"


def expected_rows(rows):
    model = SentencePieceProcessor(model_file=tokenizer_path(MODEL))
    counts = [len(model.encode(text or "")) for _, text in rows]
    return [
        (doc_id, len((text or "").encode()), n, n > 4096)
        for (doc_id, text), n in zip(rows, counts)
    ]


def test_sample_counts_match_sentencepiece(spark, sample_dir):
    rows = load(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(
        token_counts.document_token_counts(spark, sample_dir), expected_rows(rows)
    )


def test_edge_case_and_fuzz_counts_match_sentencepiece(spark):
    rows = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(3000)
        + [(n, " " * n + "a" + " " * n) for n in range(70)]
    )
    counts_df = token_counts.count_tokens(
        make_documents_df(spark, rows), tokenizer_path(MODEL)
    )
    assert_same_rows(counts_df, expected_rows(rows))


@pytest.mark.parametrize("max_bytes", [0, 200, 1 << 20])
def test_segment_cache_is_bounded_and_returns_correct_values(max_bytes):
    cache, rng = {}, random.Random(1)
    for _ in range(20):
        keys = [str(number) for number in rng.sample(range(60), 12)]
        values = segments.get_or_compute(
            cache,
            pa.array(keys),
            lambda misses: pa.array(map(int, misses), pa.int32()),
            max_bytes,
        )
        assert values.to_pylist() == list(map(int, keys))
        assert len(cache["segments"]) <= max_bytes / 8


def test_empty_input_returns_no_rows(spark):
    assert (
        token_counts.count_tokens(
            make_documents_df(spark, []), tokenizer_path(MODEL)
        ).collect()
        == []
    )
