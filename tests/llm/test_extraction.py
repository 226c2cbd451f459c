"""Tests for main-text extraction: malformed HTML parsing, DOM tree alignment and per-host template learning."""

import json
import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.dom import Page, align_layout
from rollbook.llm.extraction import extract_main_text
from rollbook.llm.queries import page_texts
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import read_rows, collect_tuples


def extract_texts(spark, pages) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, *page) for n, page in enumerate(pages)],
        "page_id long, url string, html string",
    )
    return [
        text
        for _, text in collect_tuples(
            extract_main_text(with_conflicting_columns(pages_df, "text host template")),
            "page_id",
            "text",
        )
    ]


def article(seed: int) -> list[str]:
    return [
        generate_text(5, f"title {seed}"),
        *(generate_text(8 + 25 * (seed % 3), (seed, n)) for n in range(1 + seed % 4)),
    ]


def to_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{line}</p>" for line in lines)


def links(seed: int) -> str:
    return (
        "<ul>"
        + "".join(
            f"<li><a href='/{n}'>{generate_text(4, (seed, n, 'link'))}</a>"
            for n in range(5)
        )
        + "</ul>"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;\n\tc&#233;<br>d<p>e &lt;p&gt; 1 < 2",
            ["ab & cé d", "e <p> 1 < 2"],
        ),
        (
            "<title>t</title><script>x='</p>'</SCRIPT ><style>p{}</style><!-- <p>c --><P title='a>b'>kept",
            ["kept"],
        ),
        ("&#" + "9" * 5000 + ";&#xD800;", ["\ufffd\ufffd"]),
        ("a<br>b<br>\n<br/>c", ["a b", "c"]),
        ("<b><p>one</b> two</p>three<hr>four</div></p>", ["one two", "three", "four"]),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><table><tr><td>f<td>g<tr><td>h",
            list("abcdefgh"),
        ),
        (
            "<p>a<span class='ad'>x<span>y</span>z</span>b<button>x</button><i hidden>x</i><svg/>c",
            ["abc"],
        ),
        (
            "<nav>x</nav><div id=cookieNotice>x</div><div style='display: none'>x</div><form><p>x</form>a",
            ["a"],
        ),
        (
            "<header><h1>x</h1></header><form><div class=has-sidebar><h1>a</h1><p>b<div class=sidebar>x",
            ["a", "b"],
        ),
        (
            "<article><header><h1>a</h1></header><pre><i class=comment>b</i></pre><footer>x</footer>",
            ["a", "b"],
        ),
        (
            "<div>" * 5000 + "<p>deep<p>deeper" + "</div>" * 5000 + "out<!-- cut off",
            ["deep", "deeper", "out"],
        ),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <b> </b> <div> </div> <h1> <td> <tr> </ul> <ul> </a> <a> w".split()
        )
    )
)
def test_preserves_text_for_any_tag_order(tokens):
    page = Page("".join(tokens))
    assert "".join(block.text for block in page.blocks) == "w" * tokens.count("w")
    assert all(
        block.node.place < len(align_layout(page.layout, page.layout))
        for block in page.blocks
    )


def test_alignment_preserves_slots_when_siblings_are_added_or_removed():
    content = ["div.", ["h1."], ["p."]]
    sidebar = ["div.", ["ul.", ["li."]]]
    reference = json.dumps(["", sidebar, content, ["div."]])
    reference_slots = align_layout(reference, reference)
    shifted_slots = align_layout(
        json.dumps(["", ["table."], content, ["div."]]), reference
    )
    assert (
        len(set(reference_slots)) == len(reference_slots)
        and shifted_slots[2:] == reference_slots[4:]
        and shifted_slots[1] not in reference_slots
    )


def test_extracts_articles_from_sample_data(spark, samples):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(samples / "sf0.01", "pages")
    ]
    assert collect_tuples(page_texts(spark, str(samples / "sf0.01"))) == [
        (*row, len(row[2])) for row in sorted(expected)
    ]


def test_learns_templates_without_semantic_markup(spark):
    about = generate_text(300, "about")
    boilerplate = generate_text(20, "plea")

    def boxes(seed: int, title: str, *body: str) -> str:
        banner = f"<div>{generate_text(30, seed % 2)}</div>" if seed % 3 else ""
        comments = "".join(
            f"<div><p>{generate_text(12, (seed, n, 'remark'))}</p></div>"
            for n in range(seed % 5)
        )
        content = f"<div><h1>{title}</h1>{to_html_paragraphs(body)}<div>{boilerplate}</div></div>"
        header = f"{banner}<div>{links(0)}</div><div><p>{about}</p></div>"
        return f"{header}{content}<div>{comments}</div><div>{links(seed)}</div>"

    def cells(seed: int, title: str, *body: str) -> str:
        return f"<h1>{title}</h1><table><tr><td><p>{about}</p>{links(seed)}<td>{to_html_paragraphs(body)}</table><p>{boilerplate}"

    def flat(seed: int, title: str, *body: str) -> str:
        ad, comment = (
            f"<div>{generate_text(20, (seed, kind))}</div>"
            for kind in ("advert", "remark")
        )
        return f"{links(0)}{ad}<h1>{title}</h1>{to_html_paragraphs(body)}{comment}<p>{about}"

    def sections(seed: int, title: str, *body: str) -> str:
        content = "".join(f"<section><p>{line}</p></section>" for line in body)
        return f"<h1>{boilerplate}</h1><div class=x{seed}><h1>{title}</h1>{content}</div><div class=y>{about}</div>"

    pages = [
        (f"http://{template.__name__}.example/", template(n, *article(n)))
        for template in (boxes, cells, flat, sections)
        for n in range(12)
    ]
    assert extract_texts(spark, pages) == ["\n".join(article(n)) for n in range(12)] * 4


def test_excludes_ads_at_varying_positions_and_long_comment_sections(spark):
    def render_page(seed: int, nested: bool) -> str:
        title, *body = article(seed)
        body = [
            f"<h2>{line}</h2>" if i % 2 else f"<p>{line}</p>"
            for i, line in enumerate(body)
        ]
        body.insert(
            seed % 3, f"<div class=k>{generate_text(15, ('advert', seed % 4))}</div>"
        )
        comments = f"<div><h3>Your say</h3>{to_html_paragraphs([generate_text(40, (seed, n, 'remark')) for n in range(5)])}</div>"
        content = f"<h1>{title}</h1>{''.join(body)}"
        return (
            f"<article>{content}{comments}</article>"
            if nested
            else f"<div>{content}</div>{comments}"
        )

    pages = [
        (f"http://{nested}.example/", render_page(seed, nested))
        for nested in (False, True)
        for seed in range(12)
    ]
    assert (
        extract_texts(spark, pages)
        == ["\n".join(article(seed)) for seed in range(12)] * 2
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_preserves_articles_on_hosts_with_duplicate_pages_and_shared_lines(spark):
    shared_line = generate_text(60, "shared")
    articles = (
        [article(5)] * 10
        + [[*article(5), f"edit {n}"] for n in range(20)]
        + [[*article(n), shared_line] for n in range(6)]
    )
    pages = [
        (
            f"http://{tag}.example/",
            f"<div><p>{generate_text(40, 'about')}</div><{tag}><h1>{title}</h1>{to_html_paragraphs(body)}</{tag}>",
        )
        for tag in ("article", "div")
        for title, *body in articles
    ]
    assert extract_texts(spark, pages) == ["\n".join(lines) for lines in articles] * 2


def test_handles_edge_case_pages(spark):
    long_article = [generate_text(20, n) for n in range(10_000)]
    long_html = "".join(
        f"<h2>{line}</h2>" if i % 2 else f"<p>{line}"
        for i, line in enumerate(long_article)
    )
    cases = [
        (None, None, ""),
        (None, "just text", "just text"),
        ("http://a.example/", "", ""),
        (
            "http://a.example/",
            "<nav>menu</nav><article></article><footer>end</footer>",
            "",
        ),
        (
            "http://b.example/",
            f"<div>{links(0)}</div><div><p>only page</p></div>",
            "only page",
        ),
        ("http://c.example/", f"<main>{long_html}</main>", "\n".join(long_article)),
    ] * 2
    assert extract_texts(spark, [case[:2] for case in cases]) == [
        case[2] for case in cases
    ]
    assert extract_texts(spark, []) == []
