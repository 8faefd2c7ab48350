"""Test main text extraction on synthetic pages and sites with known article text."""

from __future__ import annotations

import html
import re
from collections import Counter
from random import Random

import pytest

from carbonframe.llm import queries
from carbonframe.llm.html_blocks import parse_page
from carbonframe.llm.html_extraction import TemplateThresholds, extract_main_text
from carbonframe.llm.tables import read_pages
from carbonframe.sources.tables import create_local_df
from tests.comparison import assert_rows
from tests.llm import corpora
from tests.odd_tables import read_rows

PAGES = {
    "": [],
    "plain &amp; simple&nbsp;&#233;&#x1F600; &lt;b&gt;": ["plain & simple é😀 <b>"],
    "<p>one\n <b>bo</b>ld<p>two<br>three</div></b>": ["one bold", "two", "three"],
    "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>": list("abcde"),
    "<head><title>T</title><script>x='</p>'</script><style>p{}</style><p>a<!-- b -->": [
        "a"
    ],
    "<p>a<![weird]>b<span hidden>c</span><button><div>d</div></button>e": ["abe"],
    "<b><p>a<i></b>b</i>c</p>": ["abc"],
    "<header>H</header><nav>N</nav><p>a</p><form>F</form><aside>S</aside><footer>F": [
        "a"
    ],
    "<div class='cookieNotice'>C</div><div id=comments><article>R</article></div><p>a": [
        "a"
    ],
    "<div class='has-sidebar shadow'>a</div><div class='top ad'>A</div>": ["a"],
    "<div class='sidebar-left'><h1>Title</h1><p>Body text</p></div>": [
        "Title",
        "Body text",
    ],
    "<div><a href=/>Home</a> | <a href=/x>More</a></div><p><a href=/y>cited</a>": [
        "cited"
    ],
    "<div>out</div><main>in</main>": ["in"],
    "out<article><header><h1>T</h1></header>a<div class=ad>A</div>b</article><article>teaser": [
        "T",
        "a",
        "b",
    ],
    "<div class=css-7ad3>a<span class=ad>A</span> <span class=comment># b</span>": [
        "a # b"
    ],
    "<div class=k><h1>T</h1><p>long story</div><div class=k>more</div><div class=r>Wow!</div>": [
        "T",
        "long story",
        "more",
    ],
    "<div class=k><h1>T</h1><p>by me</div><div class=r>long story": [
        "T",
        "by me",
        "long story",
    ],
    "<article><div id=related>a</div><div class=market-share>b <i class=ad-hoc>c": [
        "a",
        "b c",
    ],
    "<article class=social-impact>a<div class=share-buttons>S</div><div id=comments>C": [
        "a"
    ],
    "<div><h1>T</h1>a long story<div id=related-work>b</div></div><div class=cookie-law>C": [
        "T",
        "a long story",
        "b",
    ],
    "<main><div><h1>T</h1>long story</div><ul><li><a href=/>cited": [
        "T",
        "long story",
        "cited",
    ],
    '<p>a < b</p><div class="cut off': ["a < b"],
    "<p>a" + "<!-- never closed" * 50_000: ["a"],
    f"&#{'0' * 5000}65; &#{'9' * 5000}; &am": ["A \N{REPLACEMENT CHARACTER} &am"],
    "<div>" * 20_000 + "deep": ["deep"],
}


@pytest.mark.parametrize("page", PAGES, ids=range(len(PAGES)))
def test_parse_page_extracts_content_blocks(page):
    parsed = parse_page(page)
    content_blocks = [
        block
        for i, block in enumerate(parsed["blocks"])
        if i not in parsed["furniture"]
    ]
    assert content_blocks == PAGES[page]


def test_removes_host_templates_by_frequency_alone(spark):
    random = Random(14)
    ads = [corpora.generate_text(random, 6) for _ in range(5)]
    rows = []

    def add_page(
        url: str | None, blocks: list[str], expect_cleaned: bool = True
    ) -> None:
        ad = ads[len(rows) % len(ads)]
        page = (
            f"<div id=n{len(rows)}><div>Home</div><div>About us</div></div><div class=x>{ad}"
            f"</div><div class=y>{''.join(f'<p>{block}' for block in blocks)}</div><div>Bye</div>"
        )
        expected_blocks = (
            blocks if expect_cleaned else ["Home", "About us", ad, *blocks, "Bye"]
        )
        rows.append((len(rows), url, page, "\n".join(expected_blocks)))

    for i in range(40):
        quoted_lines = ["A line that some articles quote."] * (i % 4 == 0)
        add_page(
            f"https://Site.example:{i}/a",
            [corpora.generate_text(random, 20), *quoted_lines],
        )
    # A third of the host's pages are duplicates of a single page.
    rows += [(None, "http://site.example/copy", *rows[1][2:])] * 20
    add_page("https://other.example/", ["Alone on its host."], expect_cleaned=False)
    for url in (None, None, None, "no host"):
        add_page(url, [corpora.generate_text(random, 5)], expect_cleaned=False)
    rows.append((99, "https://site.example/empty", None, ""))

    pages = create_local_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    actual = extract_main_text(
        pages.selectExpr("*", "1 AS host", "2 AS blocks"), use_markup=False
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in rows]
    assert_rows(actual.drop("n_template_blocks", "n_marked_blocks"), expected)


@pytest.mark.parametrize("use_markup", [False, True])
def test_detects_boilerplate_with_varying_text_by_dom_structure(spark, use_markup):
    random = Random(15)

    def build_page(title: str, paragraphs: list[str]) -> tuple[str, list[str]]:
        menu = [corpora.generate_text(random, 2) for _ in range(random.randint(1, 4))]
        ad = corpora.generate_text(random, 6)
        footer = corpora.generate_text(random, 6)
        markup = (
            f"<ul class=a><li>{'<li>'.join(menu)}</ul><div class=b>{ad}</div><div class=c>"
            f"<h1>{title}</h1><p>{'<p>'.join(paragraphs)}</div><div class=d><p>{footer}</div>"
        )
        return markup, [*menu, ad, *paragraphs, footer]

    rows = []
    # The last articles are too short to distinguish from boilerplate using their own page alone.
    for i, word_count in enumerate([40] * 8 + [1] * 3):
        paragraphs = [corpora.generate_text(random, word_count) for _ in range(2)]
        rows.append(
            (build_page(f"Story {i}", paragraphs)[0], [f"Story {i}", *paragraphs])
        )
    rows.append(
        build_page("", ["A page without a title keeps all that does not repeat."])
    )

    page_rows = [
        (page_id, "//site.example/", markup) for page_id, (markup, _) in enumerate(rows)
    ]
    pages = create_local_df(spark, page_rows, "page_id bigint, url string, html string")
    actual = extract_main_text(pages, use_markup=use_markup).select("page_id", "text")
    assert_rows(
        actual,
        [(page_id, "\n".join(blocks)) for page_id, (_, blocks) in enumerate(rows)],
    )


@pytest.mark.parametrize("use_markup", [False, True])
def test_structure_matching_keeps_second_article_section(spark, use_markup):
    random, rows = Random(17), []
    for wrapper, pages in (("main", 10), ("article", 10), ("div", 10), ("center", 1)):
        for _ in range(pages):
            blocks = [
                corpora.generate_text(random, word_count)
                for word_count in (4, 70, 3, 30)
            ]
            markup = "<{}><section class=intro><h1>{}</h1><p>{}</section><section class=details>"
            markup = (markup + "<h2>{}</h2><p>{}").format(wrapper, *blocks)
            rows.append((len(rows), f"//{wrapper}.example/", markup, "\n".join(blocks)))
    pages = create_local_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    actual = extract_main_text(pages, use_markup=use_markup).select("page_id", "text")
    assert_rows(actual, [(page_id, text) for page_id, _, _, text in rows])


def test_removed_subtrees_match_reference_counts_per_host(spark):
    random = Random(18)
    subtree_pool = [
        ("Home", "About"),
        "Home",
        (("Log in",), "Help"),
        "Bye",
        ("Deal", ("Buy", "now")),
    ]

    def collect_subtrees(tree: tuple | str) -> set:
        return {tree}.union(
            *map(collect_subtrees, () if isinstance(tree, str) else tree)
        )

    def to_html(tree: tuple | str) -> str:
        return f"<div>{tree if isinstance(tree, str) else ''.join(map(to_html, tree))}</div>"

    def strip_template(tree: tuple | str, template: set) -> list[str]:
        if tree in template or isinstance(tree, str):
            return [] if tree in template else [tree]
        return [block for child in tree for block in strip_template(child, template)]

    rows = []
    for host, num_pages in enumerate([2, 3, 6, 6, 15, 15]):
        shared_parts = [
            [part for part in subtree_pool if random.random() < 0.5]
            for _ in range(num_pages)
        ]
        trees = [
            (*parts[:1], (f"Story {i}", *parts[1:]))
            for i, parts in enumerate(shared_parts)
        ]
        counts = Counter(
            subtree for tree in trees for subtree in collect_subtrees(tree)
        )
        template = {
            subtree
            for subtree, count in counts.items()
            if count >= max(3, num_pages / 2)
        }
        for tree in trees:
            text = "\n".join(strip_template(tree, template))
            rows.append((len(rows), f"//{host}.example/", to_html(tree), text))
    pages = create_local_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    actual = extract_main_text(
        pages, TemplateThresholds(min_turn_share=0.5), use_markup=False
    )
    assert_rows(
        actual.select("page_id", "text"),
        [(page_id, text) for page_id, _, _, text in rows],
    )


def test_keeps_dom_structure_rarely_found_outside_main_content(spark):
    random = Random(16)
    rows = []
    for lead_word_count in [90] * 4 + [5] * 8:
        blocks = [
            corpora.generate_text(random, word_count)
            for word_count in (4, lead_word_count, 30)
        ]
        markup = "<div class=a><h1>{}</h1><p>{}</div><div class=b><p>{}</div>".format(
            *blocks
        )
        rows.append((len(rows), "//site.example/", markup, "\n".join(blocks)))
    pages = create_local_df(
        spark, rows, "page_id bigint, url string, html string, text string"
    )
    actual = extract_main_text(pages, use_markup=False).select("page_id", "text")
    assert_rows(actual, [(page_id, text) for page_id, _, _, text in rows])


def test_removes_article_blocks_only_if_repeated_in_nearly_all_articles(spark):
    def article_blocks(page_id: int) -> list[str]:
        return [f"Story {page_id}", *["Half of them say this."] * (page_id % 2)]

    def build_page(page_id: int) -> str:
        return f"<article><p>{'<p>'.join(article_blocks(page_id))}<div>Tell a friend!</div></article>"

    rows = [
        (page_id, f"//news.example/{page_id}", build_page(page_id))
        for page_id in range(12)
    ]
    actual = extract_main_text(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )
    expected = [("\n".join(article_blocks(page_id)), 1) for page_id in range(12)]
    assert_rows(actual.select("text", "n_template_blocks"), expected)


def test_extracts_articles_from_sample_pages(spark, large_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (row["page_id"], extract_article(row["html"]))
        for row in read_rows(large_dir, "pages")
    ]
    assert_rows(
        queries.main_texts(spark, large_dir).select("page_id", "text"), expected
    )
    frequency_only_df = extract_main_text(
        read_pages(spark, large_dir), use_markup=False
    )
    assert_rows(frequency_only_df.select("page_id", "text"), expected)
