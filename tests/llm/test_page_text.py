"""Main text of made-up pages with known articles."""

import os
import re

import pytest
from pyspark.sql import functions as F

from clvforge.llm.page_text import extract_text, main_text, text_of_pages

PROSE = [
    "The old bridge was closed in spring & the ferry took its place for two years.",
    "Short one.",
    "When the new bridge opened, people came from three towns to walk across it together.",
    "Nobody had expected that so many would come back the next day, and the day after that.",
]


def page(body, head="<title>Site</title><style>p{}</style><script>var t='</p>'</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


MENU = "<nav><ul>" + "".join(f"<li><a href='/{i}'>Menu {i}</a></li>" for i in range(9)) + "</ul></nav>"
PARAGRAPHS = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in PROSE)


def test_article_between_boilerplate():
    body = f"""<header><h1>Our site</h1></header>{MENU}<div class="ad">Buy this great thing today for less money than ever before.</div>
        <article><h1>The bridge</h1>{PARAGRAPHS}<aside>See also</aside><form><p>Write to us about this</p></form>
        <div id="comments"><p>{'A reader says a lot about bridges. ' * 30}</p></div></article>
        <div class="cookie-notice">We use cookies.</div><footer>&copy; Somebody</footer>"""
    assert main_text(page(body)) == "\n".join(["The bridge", *PROSE])


def test_article_in_plain_divisions():
    links = "".join(f"<div><a href='/{i}'>More {i}</a></div>" for i in range(12))
    assert main_text(page(f"<div>{links}</div><div><div>{PARAGRAPHS}</div></div><div>{links}</div>")) == "\n".join(PROSE)


def test_all_parts_of_an_article():
    first, second = "".join(f"<p>{p}</p>" for p in PROSE[2:] * 3), f"<p>{PROSE[2]}</p>"
    parts = f"<section>{first}</section><section><h2>Later</h2>{second}</section>"
    text = "\n".join([*PROSE[2:] * 3, "Later", PROSE[2]])
    assert main_text(page(f"{MENU}<article><h1>The bridge</h1><p>In short.</p><div class='body'>{first}</div></article>")) == "\n".join(["The bridge", "In short.", *PROSE[2:] * 3])
    assert main_text(page(f"{MENU}<article><header><h1>The bridge</h1></header>{parts}</article>")) == f"The bridge\n{text}"
    assert main_text(page(f"<main><h1>The bridge</h1><article>{parts}</article><aside><article>{second}</article></aside></main>")) == f"The bridge\n{text}"
    links = "".join(f"<div><a href='/{i}'>More {i}</a></div>" for i in range(12))
    assert main_text(page(f"<div>{links}</div><div>{parts.replace('section', 'div')}</div><div>{links}</div>")) == text


def test_names_do_not_hide_the_article():
    side = "<div class='sidebar'><p>Ten more bridges that you should see.</p></div>"
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<article class='post category-social'>", "</article>"), ("<div class='navy'>", "</div>"),
                       ("<div class='widget'>", "</div>"), ("<form id='page'><div>", "</div></form>"), ("<article class='related'>", "</article>")]:
        assert main_text(page(f"{MENU}{start}{PARAGRAPHS * 2}{end}{side}")) == "\n".join(PROSE * 2)


@pytest.mark.parametrize("name", ["reader-comments", "user-comments", "post-comments", "commentlist", "comment-42", "comments_section"])
def test_comments_stay_out(name):
    said = "<p>A reader says a lot about bridges, and then says it once more.</p>" * 40
    assert main_text(page(f"{MENU}<article>{PARAGRAPHS}<div class='{name}'>{said}</div></article>")) == "\n".join(PROSE)
    assert main_text(page(f"{MENU}<div>{PARAGRAPHS}</div><div id='{name}'>{said}</div>")) == "\n".join(PROSE)


@pytest.mark.parametrize("name", ["related-articles", "newsletter-signup", "cookie-banner", "google-ad", "share-tools", "ad-300", "social-media-links"])
def test_notices_and_adverts_stay_out(name):
    assert main_text(page(f"{MENU}<article>{PARAGRAPHS}<div class='x {name}'><p>Get this, too.</p></div></article>")) == "\n".join(PROSE)


def test_header_inside_an_article_stays():
    assert main_text(page(f"{MENU}<article><div class='post-header'><h1>The bridge</h1></div>{PARAGRAPHS}</article>")) == "\n".join(["The bridge", *PROSE])


def test_elements_that_end_by_themselves_or_never():
    assert main_text(page(f"<svg/><article><p>One</p><svg class='icon'/><iframe/>{PARAGRAPHS}</article>")) == "\n".join(["One", *PROSE])
    for start in ("<head><title>Site</title>", "<head><meta charset='utf-8'>", "<html><head><style>p{}</style><body>"):
        assert main_text(f"{start}<article>{PARAGRAPHS}</article>") == "\n".join(PROSE)
    assert main_text("<head><title>Site</title>Words at once") == "Words at once"


def test_broken_markup():
    assert main_text("<article><p><b>One two<br>three <p>four&nbsp; &#233; &lt;p&gt; <i>fi</i>ve") == "One two three\nfour é <p> five"
    assert main_text("no tags\n at all") == "no tags at all"
    assert [main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "<script>x")] == [""] * 5


def test_odd_rows(spark):
    rows = [(1, "u", None), (1, None, ""), (None, "u", page(f"<article>{'<p>word</p>' * 20_000}</article>")), (2, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit(1)).withColumn("n_chars", F.lit(None))
    found = {(r.page_id, r.url): r.n_chars for r in extract_text(pages).collect()}
    assert found == {(1, "u"): 0, (1, None): 0, (None, "u"): 5 * 20_000 - 1, (2, "u"): 1}
    assert extract_text(pages.where("page_id = -1")).count() == 0


def test_pages_table_keeps_whole_articles(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    html = {r.page_id: r.html for r in spark.read.parquet(os.path.join(folder, "pages.parquet")).collect()}
    for r in text_of_pages(spark, folder).collect():
        article = re.search(r"<article>(.*)</article>", html[r.page_id], re.DOTALL)[1]
        letters = re.sub(r"<[a-z/][^>]*>|\s", "", article).replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"').replace("&#x27;", "'").replace("&amp;", "&")
        assert re.sub(r"\s", "", r.text) == letters and r.n_chars == len(r.text)
