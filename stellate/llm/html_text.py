"""Main text of web pages, from parser events and smoothed text-to-tag ratios.

The standard library's streaming parser reports tags and text as it meets them.  Each
block element (a paragraph, a heading, a list item) counts as one line with a ratio of
text to tags.  The ratios are smoothed with a Gaussian along the page, and the lines
above a threshold mark where the main text is.  The innermost element around all of
that text is the article, or the article or main element that this one lies in: its
short lines count too, such as its heading.  What the page
itself marks as navigation, advertising, notices or comments never does.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that begin and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
    "table tbody tfoot thead tr ul".split()
)
#: Block elements that hold other blocks; an article is one of them.
CONTAINERS = frozenset("article blockquote body details div html main section table td".split())
#: Elements whose text is never part of an article.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label map menu nav noscript "
    "object script search select style svg template textarea title video".split()
)
#: Words in a class, id or role that mark an element as something beside the article.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs captcha comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus footer "
    "form gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notification overlay "
    "pager pagination paywall popup privacy promo promoted promotion recommended related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget widgets".split()
)
LISTS = frozenset("dl ol ul".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Text of these stands apart from its neighbours in a line.
SPACED = frozenset("br img option td th".split())
RADIUS = 2


@dataclass
class Line:
    """A block's text, the tags and link text in it, and the numbers of the innermost elements around it (0: none)."""

    container: int
    doubt: int
    items: int  # the list that it is in
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0
    text: str = ""


class PageLines(HTMLParser):
    """Collects the lines of a page from the parser's events."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, str]] = []  # element, its number, and how it stands to the article
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` the elements of a tag are
        self.within: dict[str, list[int]] = {"container": [0], "doubt": [0], "list": [0]}  # numbers of open elements
        self.last_container = [-1]  # where in ``open`` containers are
        self.outer: dict[str, dict[int, int]] = {"container": {}, "doubt": {}, "list": {}}  # the next such element around
        self.count = 0
        self.articles: set[int] = set()  # numbers of the elements that the page itself names as its article
        self.aside = 0
        self.links = 0
        self.lines: list[Line] = []
        self.new_line()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """The end of a declaration like ``<![if x]>``; one of an unknown kind is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def new_line(self, heading: bool = False) -> None:
        self.line = Line(*(numbers[-1] for numbers in self.within.values()), heading)
        self.lines.append(self.line)

    def roles(self, tag: str, kind: str) -> list[str]:
        """Which of the innermost elements that lines know an element may be."""
        found = {"container": tag in CONTAINERS, "doubt": kind == "doubt", "list": tag in LISTS}
        return [role for role, holds in found.items() if holds]

    def kind(self, tag: str, attributes: list[tuple[str, str | None]]) -> str:
        """'aside' for what is never article text, 'doubt' if only a name says so, else ''."""
        if tag in ASIDE:
            return "aside"
        inside = bool(self.places["article"] or self.places["main"])
        if tag == "header" and not inside:
            return "aside"
        values = {name: value or "" for name, value in attributes}
        if "hidden" in values or values.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", values.get("style", "")):
            return "aside"
        if tag in ("html", "body", "article", "main", "a"):
            return ""
        # Ids of headings, and of sections inside an article, are often made of the heading's text.
        heading = tag in HEADINGS or (tag == "section" and inside)
        names = " ".join(values.get(name, "") for name in (("class", "role") if heading else ("class", "id", "role")))
        words = re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()
        words = re.sub(r"\b(has|no|with|without)[-_ ]\w+", "", words)  # "with-sidebar" names a neighbour
        return "doubt" if names and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", words)) else ""

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.line.tags += 1
        if tag in SPACED:
            self.line.parts.append(" ")
        if tag in VOID:
            if tag in BLOCKS:
                self.new_line()
            return
        if tag in ("p", "li") and any(name == tag for name, _, _ in self.open[-1:]):
            self.close_element(len(self.open) - 1)  # its end tag may be left out
        kind = self.kind(tag, attrs)
        if tag in BLOCKS or tag in CONTAINERS or kind or tag == "a":
            self.count += 1
            self.places[tag].append(len(self.open))
            if tag in CONTAINERS:
                self.last_container.append(len(self.open))
            for role in self.roles(tag, kind):
                self.outer[role][self.count] = self.within[role][-1]
                self.within[role].append(self.count)
            self.open.append((tag, self.count, kind))
            if tag in ("article", "main"):
                self.articles.add(self.count)
            self.aside += kind == "aside"
            self.links += tag == "a"
        if tag in BLOCKS or kind == "doubt":
            self.new_line(tag in HEADINGS)

    def handle_endtag(self, tag: str) -> None:
        self.line.tags += 1
        at = self.places[tag][-1] if self.places[tag] else -1
        # A stray end tag closes nothing outside its container.
        if at >= 0 and (at >= self.last_container[-1] or tag in CONTAINERS or tag in ASIDE):
            self.close_element(at)
        if tag in BLOCKS:
            self.new_line()

    def close_element(self, at: int) -> None:
        broken = False
        while len(self.open) > at:
            tag, _, kind = self.open.pop()
            self.places[tag].pop()
            if tag in CONTAINERS:
                self.last_container.pop()
            for role in self.roles(tag, kind):
                self.within[role].pop()
            self.aside -= kind == "aside"
            self.links -= tag == "a"
            broken = broken or kind == "doubt"
        if broken:
            self.new_line()

    def handle_data(self, data: str) -> None:
        if not self.aside:
            self.line.parts.append(data)
            if self.links:
                self.line.linked += len(data)


def smoothed(values: np.ndarray) -> np.ndarray:
    """Gaussian smoothing along the page; the ends are averaged over the lines there are."""
    distance = np.arange(-RADIUS, RADIUS + 1)
    weights = np.exp(-0.5 * (distance / (RADIUS / 2)) ** 2)
    middle = slice(RADIUS, RADIUS + len(values))
    return np.convolve(values, weights)[middle] / np.convolve(np.ones(len(values)), weights)[middle]


def summed(amounts: dict[int, int], outer: dict[int, int]) -> dict[int, int]:
    """Add the amount of each element to all elements around it, which have smaller numbers."""
    for number in sorted(outer, reverse=True):
        amounts[outer[number]] += amounts[number]
    return amounts


def main_text(html: str | None) -> str:
    """The article of a page: its blocks, white space collapsed, joined by an empty line.

    Null, empty and text-free pages give an empty string; text without any tags is kept.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    for line in page.lines:
        line.text = " ".join("".join(line.parts).split())
    lines = [line for line in page.lines if line.text]
    if not lines:
        return ""
    # A name on the element around nearly all of the page marks nothing.
    held: dict[int, int] = defaultdict(int)
    for line in lines:
        held[line.doubt] += len(line.text)
    summed(held, page.outer["doubt"])
    nearly_all = 0.9 * sum(len(line.text) for line in lines)
    lines = [line for line in lines if not line.doubt or held[line.doubt] > nearly_all]
    if not lines:
        return ""
    ratios = smoothed(np.array([(len(line.text) - min(line.linked, len(line.text))) / max(1, line.tags) for line in lines]))
    content = ratios >= min(ratios.std(), ratios.max())
    # Menus beside long text are smoothed up with it, so lines that are all link do not tell where the article is.
    written = content & np.array([line.linked < len(line.text) for line in lines])
    marks = written if written.any() else content
    found: dict[int, int] = defaultdict(int)
    members: dict[int, int] = defaultdict(int)
    for line, marked in zip(lines, marks, strict=True):
        found[line.container] += bool(marked)
        members[line.container] += 1
    around = page.outer["container"]
    summed(found, around)
    summed(members, around)
    # An element around a single line is a wrapper, not an article, unless nothing else is on the page.
    whole = [n for n in around if found[n] == marks.sum() and (members[n] > 1 or len(lines) == 1)]
    article = max(whole, default=0)
    # The elements around all of the text lie in each other, the innermost with the highest number.
    article = max(page.articles.intersection(whole), default=article)
    inside = {article}
    for number, parent in around.items():  # in the order of their numbers
        if parent in inside:
            inside.add(number)
    kept = [
        line.container in inside and (chosen or line.heading or 2 * line.linked <= len(line.text))
        for line, chosen in zip(lines, content, strict=True)
    ]
    # An item that is all link, such as a source, belongs to the article if its list does.
    lists = {line.items for line, keep in zip(lines, kept, strict=True) if keep and line.items}
    return "\n\n".join(
        line.text for line, keep in zip(lines, kept, strict=True) if keep or (line.items in lists and line.container in inside)
    )


def extracted(html: Column) -> Column:
    """The main text of each page in a column of whole HTML documents."""

    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(texts, "string")(html)
