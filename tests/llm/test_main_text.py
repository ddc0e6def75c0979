"""Tests for main text extraction on pages with known article text. All sites are synthetic."""

import math
import re
from html import unescape

from hypothesis import given
from hypothesis import strategies as st

from placeweave.llm import main_text
from placeweave.llm.main_text import extract_main_text
from placeweave.llm.page_outline import Outline
from placeweave.llm.queries import page_texts
from tests.helpers import assert_rows, frame, rows
from tests.llm.corpora import (
    random_text,
    read_table_rows,
    tables,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"

# The boilerplate can only be detected by its repetition across pages, not by tags, classes or links.
DIV_LAYOUT_HTML = (
    f"<div class=a><p>{random_text(1, 150)}</p></div><div class=b><h2>{{0}}</h2><p>{{1}}<p>{{2}}</p>"
    f"<p class=c>{random_text(2, 12)}</p></div><div class=d>{random_text(3, 80)}</div>"
)
TABLE_LAYOUT_HTML = (
    "<table><tr><td><a href=/>{3}</a><td><div><h2>{0}</h2><p>{1}</p><p>{2}</p></div>"
    "<div><p>{3}</p></div><tr><td>Printed on demand</table>"
)
SEMANTIC_HTML = (
    "<body class='has-sidebar'><form><header><h1>{3}</h1></header><main><article><h1>{0}</h1>"
    "<p>{1}<span class=share>{3}</span></p><div class='ad-slot'>{3}</div><ul><li>{2}</ul>"
    "<p hidden>{3}</p><section id=comments><article><p>{3}</p></article></section></article>"
    "<article><p>{3}</p></article></main><aside>{3}</aside></form>"
)


def site(host: str, template: str, page_ids: range) -> list[tuple]:
    """Generate ``(page_id, url, html, expected_text)`` rows for one host from an HTML template."""
    pages = []
    for n in page_ids:
        parts = [random_text(10 * n + i, size) for i, size in enumerate((5, 40, 30, 9))]
        pages.append(
            (n, f"https://{host}/{n}", template.format(*parts), "\n".join(parts[:3]))
        )
    return pages


def assert_extracts(spark, pages: list[tuple]) -> None:
    pages_df = with_conflicting_columns(
        frame(spark, PAGE_SCHEMA, [page[:3] for page in pages])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    assert_rows(extract_main_text(pages_df), expected)


def generate_pages() -> list[tuple]:
    pages = []
    for page in read_table_rows("sf0.1", "pages", "page_id", "url", "html"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page[2], re.DOTALL)[1]
        )
        blocks = (" ".join(unescape(part).split()) for part in parts)
        pages.append((*page, "\n".join(filter(None, blocks))))
    return pages


def test_query_extracts_article_text(spark):
    expected = [
        (page_id, url, text, len(text)) for page_id, url, _, text in generate_pages()
    ]
    assert_rows(page_texts(spark, tables("sf0.1")), expected)


def test_extracts_articles_without_semantic_tags_or_classes(spark):
    pages = generate_pages()
    container_pattern = r"<(/?)(article|nav|aside|header|footer|form|div)\b[^>]*>"
    div_pages = [
        (page_id, url, re.sub(container_pattern, r"<\1div>", html))
        for page_id, url, html, _ in pages
    ]
    text_by_id = dict(
        rows(
            extract_main_text(frame(spark, PAGE_SCHEMA, div_pages)).select(
                "page_id", "text"
            )
        )
    )
    assert sum(text_by_id[page[0]] == page[3] for page in pages) >= 0.98 * len(pages)


def test_extracts_articles_despite_misleading_markup(spark):
    post = "<h1>{0}</h1><p>{1}</p><p>{2}</p>"
    wrapper = f"<header><h1>Site</h1></header>@<div class=end><p>{random_text(5, 12)}</p></div>"
    layouts = [
        f"<article class='post comments-open'>{post}</article>",
        f"<div class=content-sidebar-wrap><div class=post>{post}</div><aside>{{3}}</aside></div>",
        f"<form><div class=post>{post}</div></form>",
        f"<form><div class=post>{post.replace('h1', 'h2')}</div></form>",
        "<article><header><h1>{0}</h1><p>{1}</p></header><p>{2}</p></article>",
        "<div><header><h1>{0}</h1></header><div class=text><p>{1}</p><p>{2}</p></div></div>",
        "<article><h1>{0}</h1><p>{1}</p><section id=social-history><p>{2}</p></section></article>",
        "<article><p>{0}</p><h2><a href=#part>{1}</a></h2><p>{2}</p></article>",
        f"<article>{post}<div class=kommentare><p>{{3}}</p></div></article>",
        f"<article>{post}<h3>Read on</h3><ul><li><a href=/next>{{3}}</a></ul></article>",
        "<article>"
        + "<div></div>" * 7
        + "<div>{0}<br>{1}</div><div>{2}</div><div>Print</div>",
    ]
    pages = []
    for n, layout in enumerate(layouts):
        pages += site(
            f"{n}.example", wrapper.replace("@", layout), range(20 * n + 1, 20 * n + 21)
        )
    recipes = site(
        "food.example",
        SEMANTIC_HTML.replace("<ul>", "<h2>Ingredients</h2><ul>"),
        range(900, 920),
    )
    pages += [
        (*page[:3], "\nIngredients\n".join(page[3].rsplit("\n", 1))) for page in recipes
    ]
    assert_extracts(spark, pages)


def test_importance_scores_match_style_and_block_entropy(spark, monkeypatch):
    htmls = ["<div><p>same<p>a", "<div><p>same<p>b", "<div><p>same<h2>c", "<div><h2>d"]
    style_tree, trees = main_text.style_tree, []
    monkeypatch.setattr(
        main_text, "style_tree", lambda x: trees.append(style_tree(x)) or trees[0]
    )
    extract_main_text(
        frame(
            spark, PAGE_SCHEMA, [(n, "http://a/", html) for n, html in enumerate(htmls)]
        )
    )
    div_style_entropy = -sum(p * math.log(p, 4) for p in (1 / 2, 1 / 4, 1 / 4))
    # Four of the paragraphs' six distinct characters are uniformly distributed across all three pages.
    expected = [
        (4, 1, 0.0, 1.0),
        (4, 3, div_style_entropy, 1.0),
        (3, 1, 0.0, 0.333333333),
        (2, 1, 0.0, 1.0),
    ]
    assert_rows(trees[0].select("pages", "styles", "presentation", "content"), expected)


def test_templates_are_learned_per_host(spark, as_if_huge):
    pages = site("hot.example", DIV_LAYOUT_HTML, range(1, 80)) + site(
        "two.example", DIV_LAYOUT_HTML, range(80, 82)
    )
    pages += site("old.example", TABLE_LAYOUT_HTML, range(90, 95)) + site(
        "one.example", SEMANTIC_HTML, range(99, 100)
    )
    # This page's article text is boilerplate on other hosts.
    pages.append(
        (
            100,
            "http://quote.example/",
            f"<div class=a><p>{random_text(1, 150)}",
            random_text(1, 150),
        )
    )
    assert_extracts(spark, pages)


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    (page,) = site("copies.example", SEMANTIC_HTML, range(1, 2))
    edited_page = (
        2,
        page[1],
        *(part.replace(random_text(12, 30), "An update.") for part in page[2:]),
    )
    assert_extracts(spark, [page] * 20 + [edited_page])


def test_edge_case_pages(spark):
    long_text = random_text(4, 100_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Menu</nav><article></article><footer>End</footer>", ""),
        ("no tags, 1 < 2 &amp;lt; &#x1F600;&nbsp;", "no tags, 1 < 2 &lt; \U0001f600"),
        (
            "<P title='a>b'>un<b>bro</b>ken\n\t text<br>next<!-- <p>no -->",
            "unbroken text\nnext",
        ),
        (
            '<script>"</p>"</script><p>one<style>p{}</style> two<script>cut off',
            "one two",
        ),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;", "\ufffd A"),
        ("<div>" * 3000 + "deep", "deep"),
        (f"<p>{long_text}<a href='", long_text),
    ]
    pages = [
        (n or None, None if n % 2 else "", html, text)
        for n, (html, text) in enumerate(cases)
    ]
    assert_extracts(spark, pages)


def test_empty_input(spark):
    assert rows(extract_main_text(frame(spark, PAGE_SCHEMA, []))) == []


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <td> <tr> <a </a> <b> ' = &# x <!--".split()
        )
    )
)
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    outline = Outline("".join(fragments), "site")
    assert all(node.parent < index for index, node in enumerate(outline.nodes))
