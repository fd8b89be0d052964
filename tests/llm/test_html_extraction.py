"""All HTML pages in this module, including the malformed ones, are synthetic test data."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarnhouse.llm import html_extraction
from tarnhouse.llm.corpus import CORPUS_SCHEMAS, load
from tarnhouse.llm.html_outline import parse_outline
from tarnhouse.llm.page_slots import Template, extract_article_text
from tarnhouse.session import create_local_dataframe
from tests.compare import assert_same_rows
from tests.llm.texts import generate_text

# Class names and IDs in these layouts are opaque, so extraction must rely on template inference.
LAYOUTS = {
    "boxes": """<div class=k>{menu}</div><div class=w><div class=m><h1>{title}</h1>{body}
        <div class=z>{advert}</div><p>{plea}</p><p class=f>Seen {n} times</p></div>
        <div class=s><p>{about}</p><p>{advert}</p></div><div class=c>{comments}</div></div>""",
    "table": """<table><tr><td>{menu}<p>{about}<td><h1>{title}</h1>{body}<p>{plea}
        <tr><td><p>{advert}</p></table>""",
    "inner": """<div id=t><h1>Site</h1>{menu}</div><div id=x><h1>{title}</h1><div id=y>{body}
        <div id=u><h3>{n} answers</h3>{comments}</div></div></div><div id=v>{about}</div>""",
    "tagged": """<form><header>{about}</header><main><article><header><h1>{title}</h1></header>
        <section>{body}</section><aside>{advert}</aside>{comments}</article></main></form>""",
}


def make_pages_df(spark, rows):
    pages_df = create_local_dataframe(spark, rows, CORPUS_SCHEMAS["pages"])
    return pages_df.withColumns(
        {name: F.lit("extra") for name in ("host", "tokens", "text", "page")}
    )


def make_site_page(layout, n):
    rng = random.Random(f"{layout}{n}")
    title, *paragraphs = (
        generate_text(rng.random(), rng.randint(4, 30))
        for _ in range(rng.randint(2, 6))
    )
    if n % 2:
        paragraphs.insert(1, "A line that half of all articles quote.")
    items = [generate_text(rng.random(), 3) for _ in range(n % 3)]
    body = "".join(
        f"<p>{text.replace(' ', ' <a href=/x>', 1)}</a></p>" for text in paragraphs[1:2]
    )
    body = f"<p>{paragraphs[0]}{body}" + "".join(
        f"<p><b>{text}<br>" for text in paragraphs[2:]
    )
    comment = "<div class=q><div class=r>{}</div><p>{}</p></div>"
    page = LAYOUTS[layout].format(
        n=n,
        title=title,
        body=f"{body}<ul>{''.join(f'<li>{item}' for item in items)}</ul>",
        menu="<ul>"
        + "".join(f"<li><a href=/>{generate_text(k, 1)}</a>" for k in range(5))
        + "</ul>",
        about=generate_text("about", 200),
        plea="Please support this site.",
        advert=generate_text(("advert", n % 3), 12),
        comments="".join(
            comment.format(generate_text((n, k), 2), generate_text((k, n), 25))
            for k in range(n % 5)
        ),
    )
    return page, "\n".join([title, *paragraphs, *items])


def alone(page):
    return extract_article_text(*parse_outline("", page), Template([]))


def test_sample_extraction_matches_article_elements(spark, sample_dir):
    def get_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = load(spark, sample_dir, "pages").collect()
    expected = [
        (i, url, get_article_text(page), len(get_article_text(page)))
        for i, url, page in pages
    ]
    assert_same_rows(html_extraction.page_articles(spark, sample_dir), expected)


def test_infers_templates_without_semantic_class_names(spark):
    rows, expected = [], []
    for layout in LAYOUTS:
        for n in range(40):
            page, text = make_site_page(layout, n)
            url = f"https://{layout.upper() if n % 2 else layout}.example:80/{n}"
            rows.append((n, url, page))
            expected.append((n, url, text, len(text)))
    assert_same_rows(
        html_extraction.extract_articles(make_pages_df(spark, rows)), expected
    )


def test_preserves_text_for_edge_cases_and_duplicate_pages(spark):
    page = "<nav>Home</nav><h1>Title</h1><p>Body \U0001f600"
    long_text = generate_text("long", 50_000)
    rows = [
        (n, "http://copies.example/", page, "Title\nBody \U0001f600")
        for n in [1, 1, *range(9)]
    ]
    rows += [
        (None, None, None, ""),
        (20, "no url", "", ""),
        (21, None, page, "Title\nBody \U0001f600"),
        (22, "http://a.example", "<div>" * 5000 + long_text, long_text),
        (23, "http://a.example", "<script>" + long_text, ""),
        (24, "http://a.example", None, ""),
    ]
    result = html_extraction.extract_articles(
        make_pages_df(spark, [row[:3] for row in rows])
    )
    assert_same_rows(result, [(i, url, text, len(text)) for i, url, _, text in rows])


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>a &amp;lt; b&nbsp;&#233;\n\t<i>c</i>d 1 < 2", "a &lt; b é cd 1 < 2"),
        (
            '<script>x="</p>"</script><!-- <p>no --><P title="a>b">yes<style>p{}</style>',
            "yes",
        ),
        (
            "<article><p>a<div class='ad x'>no</div><p hidden>no<p>b</article><p>no",
            "a\nb",
        ),
        (
            "<div class=has-sidebar><h1>a</h1><p>long enough</div><footer>no",
            "a\nlong enough",
        ),
        (
            "<p>a<button>no</button><svg><text>no</text></svg> b<select><option>no</select>",
            "a b",
        ),
        (
            "<div><div>one</div><div>two</div><table><tr><td>3<td>4</table></div>",
            "one\ntwo\n3\n4",
        ),
        ("<nav>no</nav><div id=comments><p>no</div>", ""),
    ],
)
def test_falls_back_to_markup_when_template_is_empty(page, text):
    assert alone(page) == text


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <a> <h1> < > = ' <!-- x &".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_nonempty_blocks(fragments):
    text = alone("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_empty_input_returns_no_rows(spark):
    assert html_extraction.extract_articles(make_pages_df(spark, [])).collect() == []
