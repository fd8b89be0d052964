"""Article extraction from web pages by per-host template inference.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003). A token is an
element or text block qualified by its role (its DOM path). Tokens with the same occurrence count on
each page of a host form an equivalence class. Frequent, consistently ordered, nested classes make
up the template. The variable regions are slots, and the slot with the most content is the article.

Occurrence vectors are compared by additive fingerprints, so a host's pages never need to be grouped
into one task, and template inference shuffles only their tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import chunk_text_batches
from tarnhouse.llm.corpus import load, text_or_empty
from tarnhouse.llm.hot_keys import join_salted
from tarnhouse.llm.html_outline import parse_outline
from tarnhouse.llm.page_slots import Template, extract_article_text
from tarnhouse.llm.steps import store, materialize_result

_TOKEN_TYPE = pa.struct(
    {
        "token": pa.int64(),
        "parent": pa.int64(),
        "chars": pa.int32(),
        "times": pa.int32(),
    }
)


def extract_articles(
    pages: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.1
) -> DataFrame:
    """Return `page_id`, `url`, the extracted article `text` and its `n_chars` for each row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with line feeds. Template content is removed, as are elements whose markup identifies them as
    boilerplate (menus, ads, comments, etc.). Only the markup heuristics apply to hosts with fewer
    than `min_pages` distinct pages and to pages whose URL is null or has no host.

    Null HTML, or HTML with no article, produces empty text. Ids are passed through, including
    nulls. Duplicate pages count once for template inference but are all returned. Other columns
    are ignored, and empty input produces empty output.
    """
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        _extract_host().alias("host"),
        text_or_empty("html").alias("html"),
    )
    templates = materialize_result(
        pages.sparkSession, lambda: infer_templates(pages, min_pages, min_page_fraction)
    )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, 1 << 23, "html"):
            templates_by_host, texts = {}, []
            hosts = chunk["host"].to_pylist()
            htmls = chunk["html"].to_pylist()
            for row_index, (host, html) in enumerate(zip(hosts, htmls)):
                if host not in templates_by_host:
                    templates_by_host[host] = Template(
                        chunk["tokens"][row_index].as_py() or []
                    )
                texts.append(
                    extract_article_text(
                        *parse_outline(host, html), templates_by_host[host]
                    )
                )
            texts = pa.array(texts, pa.string())
            yield pa.record_batch(
                [
                    chunk["page_id"],
                    chunk["url"],
                    texts,
                    pc.utf8_length(texts).cast(pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    page_key = F.struct("page_id", "url")
    pages_with_templates = join_salted(
        pages, templates, "host", salt=page_key, how="left", may_broadcast=True
    )
    return pages_with_templates.mapInArrow(
        extract_from_batches, "page_id bigint, url string, text string, n_chars bigint"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page in the `pages` table."""
    return extract_articles(load(spark, data_dir, "pages"))


def infer_templates(
    pages: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Return the `tokens` of each `host`'s frequent, consistently ordered equivalence classes.

    A class is frequent if it occurs on at least `min_pages` pages and at least `min_page_fraction`
    of the host's pages. This bounds a template at 1 / min_page_fraction times the token count of
    an average page.
    """
    tokenized_pages = store(_tokenize_pages(pages.filter("host != ''")))
    occurrences = tokenized_pages.select(
        "host", "page", F.posexplode("tokens").alias("place", "t")
    )
    occurrences = occurrences.select("host", "page", "place", "t.*")
    token_stats = store(
        occurrences.groupBy("host", "token", "parent").agg(
            F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("times").alias("occurrences"),
            F.max("chars").alias("chars"),
        )
    )
    host_page_counts = token_stats.filter("parent is null").selectExpr(
        "host", "pages as host_pages"
    )
    frequent_tokens = store(
        token_stats.filter(F.col("pages") >= min_pages)
        .join(host_page_counts, "host")
        .filter(F.col("pages") >= min_page_fraction * F.col("host_pages"))
        .withColumn("is_text", F.col("chars") > 0)
        # Check tags and text separately so that a reordered menu doesn't invalidate the page layout.
        .withColumn("class", F.xxhash64("host", "vector", "is_text"))
    )
    content_stats = token_stats.groupBy(F.col("parent").alias("token")).agg(
        F.sum("chars").alias("novel_chars"),
        F.sum(F.col("chars") * F.col("occurrences")).alias("all_chars"),
    )
    fields = [
        "token",
        "parent",
        "vector",
        "is_text",
        "pages",
        "occurrences",
        *content_stats.columns[1:],
    ]
    return (
        frequent_tokens.join(
            _find_ordered_classes(occurrences, frequent_tokens), "class"
        )
        .join(content_stats, "token", "left")
        .fillna(0, ["novel_chars", "all_chars"])
        .groupBy("host")
        .agg(F.collect_list(F.struct(*fields)).alias("tokens"))
    )


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(text_or_empty("url"), host_pattern, 1))


def _tokenize_pages(pages: DataFrame) -> DataFrame:
    """Return each distinct `page` with its `tokens`, in order of first occurrence."""

    def tokenize_page(host: str, html: str) -> list[tuple]:
        elements, blocks = parse_outline(host, html)
        token_counts = Counter(element.role for element in elements)
        details = {e.role: (e.parent and e.parent.role, 0) for e in elements}
        for block in blocks:
            token = block.token()
            token_counts[token] += 1
            details[token] = block.element.role, len(block.text)
        return [
            (token, *detail, token_counts[token]) for token, detail in details.items()
        ]

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_text_batches(batches, column="html"):
            tokens = map(
                tokenize_page, chunk["host"].to_pylist(), chunk["html"].to_pylist()
            )
            yield pa.record_batch(
                [chunk["host"], pa.array(tokens, pa.list_(_TOKEN_TYPE))],
                ["host", "tokens"],
            )

    schema = "host string, tokens array<struct<token: bigint, parent: bigint, chars: int, times: int>>"
    tokenized_pages = pages.select("host", "html").mapInArrow(tokenize_batches, schema)
    return tokenized_pages.distinct().withColumn("page", F.xxhash64("tokens"))


def _find_ordered_classes(
    occurrences: DataFrame, frequent_tokens: DataFrame
) -> DataFrame:
    """Return the equivalence classes whose tokens appear in the same order on all their pages."""
    order_hash = F.xxhash64(
        F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    )
    positions = occurrences.select("page", "place", "token")
    token_classes = frequent_tokens.select("token", "class")
    return (
        join_salted(positions, token_classes, "token", salt="page", may_broadcast=True)
        .groupBy("page", "class")
        .agg(order_hash.alias("order"))
        .groupBy("class")
        .agg((F.min("order") == F.max("order")).alias("is_ordered"))
        .filter("is_ordered")
        .select("class")
    )
