"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.corpus import CORPUS_SCHEMAS, WORD_PATTERN
from tarnhouse.session import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document row key item size kept words lines digest draw copies length score".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: object, num_words: int) -> str:
    rng = random.Random(str(seed))
    syllables = "ka lo mi ne ru sta ven tor é ßa qui dor pel an is".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: object, num_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = generate_text((seed, pos), 1)
    return " ".join(words)


# (doc_id, text) pairs covering nulls, blanks, a very long text, ties, duplicate rows and duplicate IDs.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE  Two"),
    (6, "one two"),
    (7, generate_text("long", 30_000)),
    (8, generate_text("twice", 70)),
    (8, generate_text("twice", 70)),
    (9, generate_text("twice", 70)),
    (10, generate_text("first", 60)),
    (10, generate_text("second", 60)),
    (None, generate_text("twice", 70)),
    (None, generate_text("nameless", 55)),
    (None, None),
    (-(2**63), "a b   c d \x00 \U0001f600 İ é ▁ x\r\n"),
    (2**63 - 1, "x" * 20_000),
    (11, "la " * 300),
]


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build documents from (doc_id, text[, lang[, source]]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, None, None, None)[:5] for row in rows]
    df = create_local_dataframe(spark, padded_rows, CORPUS_SCHEMAS["documents"])
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_labels_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int").withColumn(
        "text", F.lit("extra")
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def brute_force_components(
    items: Sequence, are_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component."""
    labels = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if labels[a] != labels[b] and are_linked(items[a], items[b]):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def generate_fuzz_texts(count: int) -> list[tuple[int, str]]:
    """Generate random (doc_id, text) rows from characters and special tokens that tokenizers often disagree on."""
    rng = random.Random(count)
    fragments = [*"    \n\t\r\x00\x1c\x85\xa0   　▁éß梦한\U0001f600\U00010348.,'19"]
    fragments += [
        "the",
        "ing",
        "'s",
        "'ll",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
    ]
    return [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 14))))
        for n in range(100, 100 + count)
    ]
