"""The main text of web pages, found by how much text their lines hold for each tag.

The standard library's parser streams a page's tags and text, which become lines, one for each
block. Articles are dense in text and poor in tags; menus and link lists are the reverse. The
text-to-tag ratios are smoothed along the page with a Gaussian, and the lines above the spread
of the ratios form the content cluster. The text is the whole ``article`` or ``main`` element around
the region that holds most of that cluster. Without such an element it is the smallest region
that holds all of the cluster. All lines there belong to the text, headings and short ones too,
except those of elements that are named as something else, such as a sidebar or a list of
comments. A name does not count when the element holds most of the page's dense text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clvforge.llm.tables import read_table

HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "object", "canvas"}
BOILERPLATE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "textarea"}
REGIONS = {"body", "main", "article", "section", "div", "td"}
BLOCKS = REGIONS | BOILERPLATE | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "table", "tr", "th", "caption", "blockquote", "pre",
    "figure", "figcaption", "address", "fieldset", "details", "summary", "hr", "html", "center",
}
VOID = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
# What an open head may hold; anything else means that the body has begun.
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
# A name in class, id or role marks an element as something beside the article if it has one of
# these words and otherwise only words that say where or what kind of thing it is. Other names do
# not: "has-sidebar" is said of the element beside a sidebar.
BESIDE = set(
    "ad ads advert adverts advertisement advertisements advertising sponsor sponsors sponsored promo promos promotion promotions banner banners sidebar menu nav"
    " navbar navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent notice notices popup modal share sharing social related recommended"
    " newsletter subscribe signup login widget widgets contentinfo complementary search".split()
)
COMMENTS = {"comment", "comments", "commentlist", "disqus", "replies"}
DESCRIBING = set(
    "site page main top bottom left right primary secondary global mobile side article post blog reader readers user users visitor visitors guest google facebook"
    " area articles bar body box button buttons container content form icons inner items links list media posts section slot stories thread tools unit wrap wrapper".split()
)
SMOOTHING = np.exp(-0.5 * np.arange(-3, 4) ** 2 / 1.5**2)
# The article is around the innermost region with this share of the content cluster's text, and an
# element with this share is no boilerplate, whatever its name.
MOST_OF_CLUSTER = 0.6


@lru_cache(maxsize=10_000)
def said_by(name: str) -> str:
    """What a name in class, id or role says an element is: "comments", "beside", "header" or nothing."""
    words = {w for w in re.split(r"[\W_\d]+", name.lower()) if w}
    if not words <= BESIDE | COMMENTS | DESCRIBING:
        return ""
    if words & COMMENTS:
        return "comments"
    beside = words & BESIDE
    return "header" if beside == {"header"} else "beside" if beside else ""


@dataclass
class Element:
    tag: str
    hidden: bool
    boilerplate: bool
    region: int
    named: int


@dataclass
class Line:
    region: int
    boilerplate: bool
    named: int
    parts: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0
    text: str = ""

    def is_prose(self) -> bool:
        """Whether at most half of the line is link text."""
        return 2 * self.linked <= sum(map(len, self.parts))


class LineReader(HTMLParser):
    """Turns a page into lines.

    ``parents`` has each region's enclosing region, and ``articles`` the outermost ``article``
    or ``main`` element that it is or lies in, 0 for none. ``names`` has, for each element that
    only its name marks as boilerplate, the next such element around it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, False, 0, 0)]
        self.parents = [0]
        self.articles = [0]
        self.names = [0]
        self.in_link = False
        self.lines = [Line(0, False, 0)]

    def start_line(self) -> None:
        top = self.open[-1]
        if self.lines[-1].parts:
            self.lines.append(Line(top.region, top.boilerplate, top.named))
        else:
            self.lines[-1].region, self.lines[-1].boilerplate, self.lines[-1].named = top.region, top.boilerplate, top.named

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag == "br":
            self.handle_data(" ")
        if tag == "a":
            self.in_link = True
        if tag not in VOID and (tag in HIDDEN or tag in BLOCKS and tag != "p"):
            top = self.open[-1]
            around = self.articles[top.region]
            said = set() if tag == "body" else {said_by(name) for k, v in attrs if v and k in ("class", "id", "role") for name in v.split()}
            # The header of an article has its title. Some sites put whole pages into one form.
            doubtful = tag == "form" or "beside" in said or "header" in said and not around
            # Comments are dense text too, so how much they hold says nothing about them.
            other = "comments" in said or tag in BOILERPLATE and tag != "form" and not (tag == "header" and around)
            # An article may follow a menu that was never closed. One inside another is no new start.
            fresh = tag in ("article", "main") and not around
            named = 0 if fresh else top.named
            if doubtful:
                self.names.append(named)
                named = len(self.names) - 1
            region = top.region
            if tag in REGIONS:
                self.parents.append(region)
                region = len(self.parents) - 1
                self.articles.append(around or (region if tag in ("article", "main") else 0))
            hidden = tag in HIDDEN or top.hidden and tag != "body"
            self.open.append(Element(tag, hidden, other or top.boilerplate and not fresh, region, named))
        if tag in BLOCKS:
            self.start_line()

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Browsers read <div/> as <div>. What is not shown anyway, such as <svg/>, ends by itself.
        if tag in HIDDEN:
            self.lines[-1].tags += 1
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag == "a" or tag in BLOCKS:
            self.in_link = False
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
        if tag in BLOCKS:
            self.start_line()

    def handle_data(self, data: str) -> None:
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        if not self.open[-1].hidden:
            self.lines[-1].parts.append(data)
            self.lines[-1].linked += len(data) * self.in_link


def page_lines(html: str) -> tuple[list[Line], LineReader]:
    """The lines with text, white space turned into single spaces, and the reader that found them."""
    reader = LineReader()
    reader.feed(html)
    reader.close()
    for line in reader.lines:
        line.text = " ".join("".join(line.parts).split())
    return [line for line in reader.lines if line.text], reader


def content_cluster(lines: list[Line]) -> np.ndarray:
    """Which lines have a smoothed text-to-tag ratio above the ratios' standard deviation."""
    ratios = np.array([len(line.text) / line.tags for line in lines])
    edge = len(SMOOTHING) // 2
    weights = np.convolve(np.ones(len(ratios)), SMOOTHING)[edge : edge + len(ratios)]
    smooth = np.convolve(ratios, SMOOTHING)[edge : edge + len(ratios)] / weights
    chosen = smooth > smooth.std()
    return chosen if chosen.any() else smooth == smooth.max()


def held_text(lines: list[Line], places: list[int], parents: list[int]) -> np.ndarray:
    """How much of the content cluster's text each place holds, with the places inside it."""
    cluster = [(line, place) for line, place, chosen in zip(lines, places, content_cluster(lines)) if chosen]
    # Links beside the article are in the cluster only because the ratios are smoothed.
    cluster = [(line, place) for line, place in cluster if line.is_prose()] or cluster
    held = np.zeros(len(parents), dtype=np.int64)
    for line, place in cluster:
        held[place] += len(line.text)
    # Places are numbered as they open, so those inside one come after it.
    for place in range(len(parents) - 1, 0, -1):
        held[parents[place]] += held[place]
    return held


def without_named(lines: list[Line], names: list[int]) -> list[Line]:
    """The lines outside elements named as boilerplate, unless those hold most of the dense text."""
    if not any(line.named for line in lines):
        return lines
    held = held_text(lines, [line.named for line in lines], names)
    dropped = held < MOST_OF_CLUSTER * held[0]
    for name in range(1, len(names)):
        dropped[name] |= dropped[names[name]]
    return [line for line in lines if not dropped[line.named]]


def main_text(html: str | None) -> str:
    """Lines of the article in page order, joined by newlines; empty if the page has none."""
    lines, page = page_lines(html or "")
    lines = without_named([line for line in lines if not line.boilerplate], page.names)
    if not lines:
        return ""
    parents = page.parents
    held = held_text(lines, [line.region for line in lines], parents)
    densest = int(np.flatnonzero(held >= MOST_OF_CLUSTER * held[0])[-1])
    article = page.articles[densest] or int(np.flatnonzero(held == held[0])[-1])
    inside = np.zeros(len(parents), dtype=bool)
    inside[article] = True
    for region in range(article + 1, len(parents)):
        inside[region] = inside[parents[region]]
    return "\n".join(line.text for line in lines if inside[line.region])


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without any text beside boilerplate, has an empty text of 0
    characters. Plain text without tags is one line. Repeated rows and null ids or URLs are
    treated like any other row, and other columns are ignored.
    """

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html) for html in batch["html"]]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(each, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
