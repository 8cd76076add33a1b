"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit, replace

from marketmood.llm import queries
from marketmood.llm.html_blocks import split_blocks
from marketmood.llm.html_text import extract_main_text
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import generate_prose

FIRST = generate_prose(1, 60)
SECOND = generate_prose(2, 60)
OTHER = generate_prose(3, 60)
MEDIUM_LENGTH_TEXT = (
    "It is one of those lines that are neither long nor short, and it has stop words."
)
KEYWORDS = (
    "lamps, chairs, tables, sofas, shelves, carpets, curtains, mirrors, beds, desks"
)
RUSSIAN = " ".join(["Совет города вчера обсудил новый план развития набережной."] * 4)
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>About us</a></ul>"

PAGES = {
    "short blocks between good ones stay": (
        f"{LINKS}<p>Posted today<p>{FIRST}<p>Indeed.<p>{SECOND}<p>All rights reserved{LINKS}",
        [FIRST, "Indeed.", SECOND],
    ),
    "a heading joins the text after it": (
        f"{LINKS}<h1>Title</h1><div>{FIRST}</div><h2>More</h2>",
        ["Title", FIRST],
    ),
    "a middling block needs a good neighbour": (
        f"<p>{MEDIUM_LENGTH_TEXT}{LINKS}<p>{FIRST}<p>So.<p>{MEDIUM_LENGTH_TEXT}",
        [FIRST, "So.", MEDIUM_LENGTH_TEXT],
    ),
    "keyword lists and long links go": (
        f"<p>{KEYWORDS}<p>{FIRST}<p><a href=x>{OTHER}</a>",
        [FIRST],
    ),
    "furniture goes however good it reads": (
        f"<header>{OTHER}</header><div class='cookie-notice'>{OTHER}</div><div class='has-sidebar'>{FIRST}</div>"
        f"<aside>{OTHER}</aside><form><p>{OTHER}</form><div id=userComments><article>{OTHER}</article></div>",
        [FIRST],
    ),
    "a declared article keeps its short and odd blocks": (
        f"<main><p>{OTHER}<article><header><h1>Title</h1></header><p>{KEYWORDS}<div class=ad>{OTHER}</div>"
        f"<p>Yes.</p>{LINKS}<p>{FIRST}<p>End.</article></main><footer>{OTHER}",
        ["Title", KEYWORDS, "Yes.", FIRST, "End."],
    ),
    "a teaser does not displace the story in the main element": (
        f"<p>{OTHER}<main><p>{FIRST}<p>{KEYWORDS}<p>{SECOND}</main><article>{MEDIUM_LENGTH_TEXT}</article>",
        [FIRST, KEYWORDS, SECOND, MEDIUM_LENGTH_TEXT],
    ),
    "a teaser does not displace an unmarked story": (
        f"<div><h1>Title</h1><p>{FIRST}<p>{SECOND}<p>{KEYWORDS}</div>{LINKS}<article>{MEDIUM_LENGTH_TEXT}</article>",
        ["Title", FIRST, SECOND, MEDIUM_LENGTH_TEXT],
    ),
    "a small main element does not displace an unmarked story": (
        f"<main>{MEDIUM_LENGTH_TEXT}</main><div><p>{FIRST}<p>{SECOND}</div>",
        [MEDIUM_LENGTH_TEXT, FIRST, SECOND],
    ),
    "markup, references and white space": (
        "<title>T</title><style>p{}</style><ARTICLE><script>var t='</p>';</script><!-- <p>no</p> -->"
        "<p> A<b>b</b>\n\tc&amp;d &#233;&lt;i&gt; 1 < 2<br>e🙂<span hidden>no</span><br> <br>f</div></span>",
        ["Ab c&d é<i> 1 < 2 e🙂", "f"],
    ),
    "a short block follows the good neighbour in its own box": (
        f"<div>{LINKS}<div>Monday</div><div><p>Well.<p>{FIRST}<p>The end.</div><div>All rights reserved</div></div>",
        ["Well.", FIRST, "The end."],
    ),
    "unmarked prose beside the box of the headline goes": (
        f"<div><div><h1>Title</h1><div><p>{FIRST}<p>{SECOND}</div></div><div><h3>Replies</h3><p>{OTHER}</div></div>",
        ["Title", FIRST, SECOND],
    ),
    "a table layout": (
        f"<table><tr><td>{LINKS}{OTHER}<td><h1>Title</h1>{FIRST}<br><br>{SECOND}</table>",
        ["Title", FIRST, SECOND],
    ),
    "a headline and lead in a box of their own": (
        f"<div><h1>Title</h1><p>{FIRST}</div><div><p>{SECOND}<p>{OTHER}</div>",
        ["Title", FIRST, SECOND, OTHER],
    ),
    "a form around the whole page": (
        f"<form><p>{OTHER}<main>{FIRST}</main></form>",
        [FIRST],
    ),
    "a very long and deep page": (
        "<article>" + "<div><b>word " * 5000,
        ["word"] * 5000,
    ),
    "a wrapper named like furniture": (
        f"<div class='site sticky-header'>{LINKS}<h1>Title</h1><p>{FIRST}<div class=comments><p>{OTHER}<p>{SECOND}",
        ["Title", FIRST],
    ),
    "an article inside a page-wide form": (
        f"<form>{LINKS}<article><p>{FIRST}</article><footer>{OTHER}",
        [FIRST],
    ),
    "an untitled story inside a wrapper": (
        f"<div class=content-sidebar-wrap><p>{FIRST}<p>{SECOND}<div class=sidebar>{OTHER}</div></div>",
        [FIRST, SECOND],
    ),
    "an article with a state in its class": (
        f"<article class='post comments-open'>{FIRST}</article>",
        [FIRST],
    ),
    "a main element with a layout class": (
        f"<main class='layout sidebar-right'>{FIRST}</main><aside>{OTHER}",
        [FIRST],
    ),
    "content that is named like furniture": (
        f"<article><p>{FIRST}<section id=share-price>{SECOND}</section><div class=share-buttons>Share this</div>"
        "<p>Cuts to <span class=social-security>pensions</span> and <em class=ad>ads</em>.</article>",
        [FIRST, SECOND, "Cuts to pensions and ads."],
    ),
    "a hinted block outside an article needs good neighbours": (
        f"<div class=promo-spring>{OTHER}</div><p>{FIRST}<div id=share-price>{MEDIUM_LENGTH_TEXT}</div><p>{SECOND}",
        [FIRST, MEDIUM_LENGTH_TEXT, SECOND],
    ),
    "a site's name is no headline": (
        f"<header><h1>Site</h1><p>{MEDIUM_LENGTH_TEXT}</header><p>{FIRST}",
        [FIRST],
    ),
    "nothing but furniture": (
        f"<div class=ad>{FIRST}</div><footer><p>{OTHER}<p>{SECOND}</footer>",
        [],
    ),
    "an unclosed anchor is no link": (f"<a name=top><p>{FIRST}", [FIRST]),
    "a language without a stop list": (
        f"{LINKS}<div>{RUSSIAN}</div><div class=cookies>{OTHER}</div>",
        [RUSSIAN],
    ),
    "null": (None, []),
    "empty": ("", []),
    "no text": ("<html><![odd[x]]><body><p></p><a href='unclosed", []),
}


@pytest.fixture(scope="module")
def extracted(table):
    pages = table(
        [(name, markup) for name, (markup, _) in PAGES.items()],
        "name string, html string",
    ).coalesce(1)
    return {row.name: row for row in extract_main_text(pages).collect()}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_expected_text(extracted, name):
    expected = "\n".join(PAGES[name][1])
    assert (extracted[name].text, extracted[name].n_chars) == (expected, len(expected))


def reference_two_pass_filter(blocks, stop_list):
    """Return the texts of the content blocks on a page with no markup hints. Each block is (plain words, linked words)."""

    def classify_block(plain, linked):
        words = plain + linked
        length = len(" ".join(words))
        stop_word_density = sum(word in stop_list for word in words) / len(words)
        if len("".join(linked)) > len("".join(plain)) or (
            linked if length < 70 else stop_word_density < 0.08
        ):
            return "bad"
        return (
            "short"
            if length < 70
            else "good" if length >= 160 and stop_word_density >= 0.18 else "near"
        )

    def flag_good_neighbours(labels, index):
        sides = reversed(labels[:index]), labels[index + 1 :]
        return [
            next((label for label in side if label in ("good", "bad")), "bad") == "good"
            for side in sides
        ]

    labels = [classify_block(*block) for block in blocks]
    for pending_label, combine in (("near", any), ("short", all)):
        context_labels = [
            "good" if combine(flag_good_neighbours(labels, index)) else "bad"
            for index in range(len(labels))
        ]
        labels = [
            new if old == pending_label else old
            for old, new in zip(labels, context_labels, strict=True)
        ]
    return [
        " ".join(plain + linked)
        for (plain, linked), label in zip(blocks, labels, strict=True)
        if label == "good"
    ]


def test_two_pass_filter_matches_reference_and_depends_on_stop_list(table):
    rng, stop_list = random.Random(0), {"the", "of"}

    def generate_block():
        words = rng.choices(
            ["the", "harbour"],
            [rng.choice([0, 2, 5]), 10],
            k=rng.choice([2, 6, 14, 35]),
        )
        num_linked = rng.choice([0, 0, 0, 1, len(words) - 1])
        return words[num_linked:], words[:num_linked]

    def render_html(blocks):
        return "".join(
            f"<p>{' '.join(plain)} <a href=x>{' '.join(linked)}</a>"
            for plain, linked in blocks
        )

    pages = [
        rng.sample(
            [(["of", "ships"] * 400, []), *(generate_block() for _ in range(9))], 10
        )
        for _ in range(300)
    ]
    pages_df = table(
        [(page_id, render_html(page)) for page_id, page in enumerate(pages)],
        "page_id long, html string",
    )
    expected = [
        (page_id, "\n".join(reference_two_pass_filter(page, stop_list)))
        for page_id, page in enumerate(pages)
    ]
    assert_same_rows(
        extract_main_text(pages_df, stop_list=stop_list).select("page_id", "text"),
        expected,
    )
    assert (
        len(
            set(
                extract_main_text(pages_df, stop_list=[])
                .select("page_id", "text")
                .collect()
            )
            - set(expected)
        )
        > 100
    )


def test_link_density_counts_visible_characters():
    [block] = split_blocks("<p>abc <a href='long-address'>d </a></p>").blocks
    assert block.link_density == 0.25


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(table):
    pages = table(
        [(None, f"<p>{FIRST}")] * 2 + [(1, None)], "page_id long, html string"
    ).withColumn("Text", lit(1))
    result = extract_main_text(pages)
    assert_same_rows(
        result.select("page_id", "text"), [(None, FIRST), (None, FIRST), (1, "")]
    )
    assert "Exchange" not in get_physical_plan(result)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_page_texts_query_extracts_articles_from_realistic_pages(spark, data_dir):
    expected = []
    for page in queries.read_corpus_table(spark, data_dir, "pages").collect():
        article = page.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<.*?>", "", block)).split()
            for block in re.split("<p>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, data_dir), expected)
    for tag, wrapper in (
        ("<nav>", "<div class='site sticky-header'>"),
        ("<article>", "<form>"),
    ):
        wrapped_html = replace("html", lit(tag), lit(wrapper + tag))
        pages = queries.read_corpus_table(spark, data_dir, "pages").withColumn(
            "html", wrapped_html
        )
        assert_same_rows(
            extract_main_text(pages).select("page_id", "url", "text", "n_chars"),
            expected,
        )
