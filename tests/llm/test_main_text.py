import re
from html import unescape

import pytest

from celltide.llm import queries
from celltide.llm.html_blocks import BOILERPLATE_WORDS, Page
from celltide.llm.main_text import (
    extract_main_text,
    extract_page_text,
    compute_path_ratios,
)
from tests.llm.helpers import collect_by_id, make_pages_df

FIRST_PARAGRAPH = (
    "The river rose for three days, and the town, used to it, moved upstairs."
)
SECOND_PARAGRAPH = (
    "By Sunday the water had gone again. It left mud, a boat and two ducks."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
COMMENTS_HTML = (
    "<p>I was there, and it was worse, much worse, than this report says it was.</p>"
    * 12
)
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story that you may like, too</a></li>" * 8
    + "</ul>"
)


@pytest.mark.parametrize(
    "html",
    [
        f"<nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>All rights reserved.</footer>",
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div id='b'><div>Imprint</div></div>",
        f"<main><article>{ARTICLE_HTML}</article><section id='comments'>{COMMENTS_HTML}</section></main>",
        f"<article>{ARTICLE_HTML}<div class='ad-slot'>Buy now, pay later.</div><aside>{COMMENTS_HTML}</aside>",
        f"<div class='cookieNotice'>{COMMENTS_HTML}</div><div class='post'>{ARTICLE_HTML}{LINKS_HTML}</div>",
        f"<div class='layout with-sidebar'><div>{ARTICLE_HTML}</div><div class='sidebar'>{COMMENTS_HTML}</div>",
        f"<form><div class='content'>{ARTICLE_HTML}</div><div class='footer'>Imprint</div></form>",
        f"<article class='tag-social'>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section>",
        f"<main><div>{ARTICLE_HTML}</div><article class='comment'>{COMMENTS_HTML}</article></main>",
        f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr class='b'><td>Imprint</table>",
        f"<header><h1>Daily</h1></header><article><header><h1>Flood</h1></header><div><p>{FIRST_PARAGRAPH}"
        f"<p><b>{SECOND_PARAGRAPH}</div><form><label>Name</label><textarea>Say</textarea></form></article>",
        f"<title>x</title><script>var a='</p><p>no';</script><!-- <p>no</p> -->{ARTICLE_HTML}<p hidden>no",
    ],
)
def test_extracts_only_article_text(html):
    assert extract_page_text(html) == EXPECTED_TEXT


@pytest.mark.parametrize("level", "12")
@pytest.mark.parametrize(
    "layout",
    [
        "<div class='post has-comments'>{story}</div>",
        "<div class='wrap has-sidebar'>{story}</div>",
        "<form id='page'>{story}</form>",
        "<p>News, views and weather.</p><div class='wrap has-sidebar'>{story}</div>",
        "<p>News, views and weather.</p><form>{story}</form>",
        "<main><article>{story}</article><div class='responses'>{chatter}{chatter}</div></main>",
        "<main><article>{story}</article><div class='voices'>{chatter}{chatter}</div></main>",
        "<app-header>The Daily, since 1901.</app-header>{story}<app-footer>Imprint.</app-footer>",
        "<div role='navigation'>Home, News.</div><div>{story}<div class='share'>Tell others.</div>",
    ],
)
def test_extracts_article_from_common_layouts(layout, level):
    article_html = ARTICLE_HTML.replace("h1", f"h{level}")
    assert (
        extract_page_text(layout.format(story=article_html, chatter=COMMENTS_HTML))
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("attribute", ["class", "id"])
def test_boilerplate_keyword_does_not_empty_page_or_drop_inline_text(attribute):
    for word in BOILERPLATE_WORDS:
        attribute_html = f"{attribute}='{word}'"
        assert (
            extract_page_text(f"<div {attribute_html}><p>{FIRST_PARAGRAPH}</p></div>")
            == FIRST_PARAGRAPH
        )
        assert (
            extract_page_text(f"<article {attribute_html}>{ARTICLE_HTML}</article>")
            == EXPECTED_TEXT
        )
        assert (
            extract_page_text(f"<p>Up <span {attribute_html}>41.20</span> today.")
            == "Up 41.20 today."
        )


def test_keeps_content_sections_and_headings_with_boilerplate_keywords():
    html = f"<article>{ARTICLE_HTML}<section id='related-work'><h2 id='social-impact'>Before</h2>"
    html += f"<p>{FIRST_PARAGRAPH}</p></section><h2 id='comments'>Comments</h2><p>{SECOND_PARAGRAPH}</p></article>"
    assert (
        extract_page_text(html)
        == f"{EXPECTED_TEXT}\nBefore\n{FIRST_PARAGRAPH}\nComments\n{SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "html",
    [
        "<h1>Flood</h1><section><h2>A</h2>{many}</section><section id=b><h2>B</h2>{one}</section>",
        "<div class=x><h1>Flood</h1><div class=h><h2>A</h2></div>{boxed}<div class=h><h2>B</h2>"
        "</div><div class=p>{one}</div></div><div class=end>Imprint</div>",
        "<div class=x><h1>Flood</h1><h2>A</h2>{many}<div class='inline-ad'>Buy it now.</div>"
        "<h2>B</h2>{one}</div><div class=more>{teasers}</div>",
    ],
)
def test_extracts_full_multi_section_article(html):
    paragraph = f"<p>{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}</p>"
    actual = extract_page_text(
        html.format(
            many=paragraph * 6,
            boxed=f"<div class=p>{paragraph}</div>" * 6,
            one=paragraph,
            teasers=f"<article><h2><a href=x>Other</a></h2><p>{FIRST_PARAGRAPH}</p></article>"
            * 9,
        )
    )
    text = f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    assert actual.splitlines() == ["Flood", "A", *[text] * 6, "B", text]


def test_keeps_title_and_lead_paragraph_above_body():
    body = f"<div class='b'>{f'<p>{SECOND_PARAGRAPH}</p>' * 9}</div>"
    html = f"<div><header>Daily</header><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p>{body}<div>Imprint</div></div>"
    assert extract_page_text(html) == "\n".join(
        ["Flood", FIRST_PARAGRAPH, *[SECOND_PARAGRAPH] * 9]
    )


def test_computes_ratios_per_tag_path():
    html = "<div><p>One, two.</p><p>Three <a href=x>four</a></p></div><div><p>Five!</p></div>"
    page = Page(html + "<li><a href=y>Only a link.</a>")
    ratios, link_density = compute_path_ratios(page)
    assert [path.tag for path in page.paths] == ["", "div", "p", "li"]
    assert ratios[2].tolist() == pytest.approx([20, 20 / 2, 20 / 3, 1 + 3 / 3])
    assert (
        link_density.tolist() == pytest.approx([0, 0, 4 / 24, 1])
        and not ratios[[0, 1, 3]].any()
    )


def test_blocks_with_same_tag_path_are_classified_together():
    assert (
        extract_page_text(f"<div>{ARTICLE_HTML}</div><div><p>Imprint</p></div>")
        == f"{EXPECTED_TEXT}\nImprint"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<p title='a>b'> Fish &amp;\n"
    html += " chips,&#32;<i>sal</i>ted&nbsp; &lt;p&gt; 1 < 2.<br>Next.</p>"
    assert extract_page_text(html) == "Fish & chips, salted <p> 1 < 2.\nNext."


def test_keeps_short_blocks_within_article():
    html = f"<div>{ARTICLE_HTML}<h2>After</h2><ul><li>Mud<li>Ducks</ul>"
    html += "<blockquote><p>Wet</blockquote></div>"
    assert extract_page_text(html) == f"{EXPECTED_TEXT}\nAfter\nMud\nDucks\nWet"


def test_handles_edge_case_pages(spark):
    long_html = "<p>" + "word, " * 200_000
    htmls = [
        None,
        "",
        f"<nav>{COMMENTS_HTML}</nav>",
        "<div>" * 20_000 + "deep",
        long_html,
        "<a href='",
        "bare",
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    actual = extract_main_text(
        make_pages_df(spark, [*rows, rows[-1], (None, "u", "🙂")])
    ).collect()
    expected_texts = ["", "", "", "deep", long_html[3:-1], "", "bare", "bare", "🙂"]
    assert sorted((row.text, row.n_chars) for row in actual) == sorted(
        (t, len(t)) for t in expected_texts
    )
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_extracts_articles_from_crawl_dataset(spark, dataset):
    actual = collect_by_id(queries.page_main_texts(spark, dataset), "page_id")
    for page in queries.table(spark, dataset, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(part).split()) for part in re.split("<[^>]*>", article)
        )
        assert actual[page.page_id].text == "\n".join(filter(None, blocks))
