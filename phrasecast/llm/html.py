"""Main text of web pages.

The parser's events cut a page into lines, one for each block element.  Menus,
forms, scripts, adverts and the like are left out by their elements and names.
Layout wrappers often have such names, too ("has-sidebar"), so a name counts only
if the elements that carry it don't hold the page's main content.
Each line has a ratio of text to tags.  The ratios are smoothed with a Gaussian
over neighbouring lines and split into two clusters.  A region (an article or
another container) is dense if most of its text stands in lines of the upper
cluster.  The smallest container around all dense regions is the main text.  It is
kept whole, so its short paragraphs stay, wherever they stand; only menus are left out.

Character references are decoded; white space in a block is one space.  A null or
empty page has an empty text.  Broken markup is read as far as it makes sense.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phrasecast.llm.frames import carry, per_batch, restore

#: Elements that never hold an article's text.
SKIPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button",
           "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
#: Words in a class, id or role that mark an element as probably no part of the article.
BOILERPLATE = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs",
               "consent", "cookie", "cookies", "disclaimer", "footer", "masthead", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "share", "sharing", "sidebar",
               "social", "sponsored", "subscribe", "widget"}
#: Words that mark what follows an article: it can be longer than the article itself.
FOLLOWING = {"comment", "commentlist", "comments", "disqus", "related", "replies"}
#: First words of names that describe the layout around an element, not its content.
LAYOUT = {"has", "no", "with", "without"}
BLOCKS = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p",
          "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
REGIONS = {"article", "body", "div", "main", "section", "td"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Lines over which ratios are smoothed.
SMOOTHING = 1.0


#: A region with so many links, of so few characters on average, and hardly any
#: other text is a menu.
MENU_LINKS = 3
MENU_LINK_CHARS = 40
NONE: frozenset[str] = frozenset()


@dataclass
class Region:
    parent: int
    tag: str = ""
    names: frozenset[str] = NONE

    def like(self, other: Region) -> bool:
        """Whether both look like parts of one sequence."""
        return self.tag == other.tag and (self.names == other.names or not self.names.isdisjoint(other.names))


@dataclass
class Line:
    """``tags`` and ``parts`` have the boilerplate names around each tag and text."""
    region: int
    main: bool = False
    tags: list[frozenset[str]] = field(default_factory=list)
    parts: list[tuple[str, frozenset[str]]] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    text: str = ""


def boilerplate_names(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
    words = {x: re.split(r"[^a-z]+", x) for x in names}
    return frozenset(x for x, w in words.items() if not (BOILERPLATE | FOLLOWING).isdisjoint(w) and w[0] not in LAYOUT)


class Lines(HTMLParser):
    """Collects the lines of a page outside skipped elements."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines, self.regions = [Line(0)], [Region(0)]
        self.open: list[tuple[str, int, bool, frozenset[str]]] = []  # element, region, skipped, names

    def _now(self) -> tuple[int, bool, frozenset[str]]:
        return self.open[-1][1:] if self.open else (0, False, NONE)

    def _inside(self) -> bool:
        return any(x[0] in ("article", "main") for x in self.open)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        region, skipped, names = self._now()
        inside = False
        if tag in BLOCKS:
            if tag == "p" and self.open and self.open[-1][0] == "p":
                self.open.pop()
                region, skipped, names = self._now()
            inside = self._inside()
            if tag in REGIONS and not (inside and tag not in ("article", "main")):
                own = " ".join(v for k, v in attrs if k in ("class", "id") and v)
                self.regions.append(Region(region, tag, frozenset(re.sub(r"\d+", "", own).split())))
                region = len(self.regions) - 1
            skipped |= tag == "header" and not inside
        if not skipped and tag not in ("body", "html", "article", "main"):
            skipped = tag in SKIPPED
            names |= boilerplate_names(attrs)
        if tag in BLOCKS:
            self.lines.append(Line(region, inside or tag in ("article", "main")))
        elif tag == "br":
            self.lines[-1].parts.append((" ", NONE))
        if not skipped:
            self.lines[-1].tags.append(names)
        if tag not in VOID:
            self.open.append((tag, region, skipped, names))

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
        if tag in BLOCKS:
            self.lines.append(Line(self._now()[0], self._inside()))

    def handle_data(self, data: str) -> None:
        _, skipped, names = self._now()
        if not skipped:
            self.lines[-1].parts.append((data, names))
            if any(x[0] == "a" for x in self.open[-3:]):
                self.lines[-1].links.append(data)


def smooth(values: np.ndarray, width: float = SMOOTHING) -> np.ndarray:
    """Gaussian mean of each value and its neighbours."""
    reach = int(3 * width)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    full = np.convolve(values, weights)[reach:reach + len(values)]
    return full / np.convolve(np.ones(len(values)), weights)[reach:reach + len(values)]


def threshold(values: np.ndarray) -> float:
    """The border between two clusters of values (means, in turn with borders)."""
    border = values.mean()
    for _ in range(20):
        above = values >= border
        if above.all():
            break
        new = (values[above].mean() + values[~above].mean()) / 2
        if new == border:
            break
        border = new
    return border


def measure(lines: list[Line], dropped: set[str]) -> tuple[list[Line], np.ndarray, np.ndarray]:
    """The lines that have text outside elements with ``dropped`` names, their
    lengths, and whether they are in the upper cluster."""
    for line in lines:
        line.text = " ".join("".join(x for x, names in line.parts if dropped.isdisjoint(names)).split())
    lines = [x for x in lines if x.text]
    size = np.array([len(x.text) for x in lines], float)
    if not lines:
        return lines, size, size > 0
    tags = np.array([1 + sum(map(dropped.isdisjoint, x.tags)) for x in lines])
    ratio = smooth(np.log1p(size / tags))
    return lines, size, ratio >= threshold(ratio)


def names_to_drop(lines: list[Line]) -> set[str]:
    """Boilerplate names whose elements don't hold the page's main content.

    That is most of the text in articles or most of the dense text.  A name of
    nothing but boilerplate words ("sidebar") must hold all text in articles, if
    there is any.  Names of what follows an article, such as a discussion, are judged by
    its start: their elements must hold the first text that is left."""
    if not any(names for line in lines for _, names in line.parts):
        return set()
    lines, size, content = measure(lines, set())
    parts = [(len(text.strip()), line.main, upper, names)
             for line, upper in zip(lines, content.tolist()) for text, names in line.parts if text.strip()]
    follows = {x for *_, names in parts for x in names if not FOLLOWING.isdisjoint(re.split(r"[^a-z]+", x))}
    judged = [x for x in parts if follows.isdisjoint(x[3])]
    if not any(upper for _, _, upper, _ in judged):  # what follows is denser than the rest
        judged = [(n, inside, True, names) for n, inside, _, names in judged]
    main, dense, all_main, all_dense = Counter(), Counter(), 0, 0
    for n, inside, upper, names in judged:
        all_main += n * inside
        all_dense += n * upper
        for name in names:
            main[name] += n * inside
            dense[name] += n * upper
    plain = lambda name: BOILERPLATE.issuperset(filter(None, re.split(r"[^a-z]+", name)))
    dropped = {name for name in main if name not in follows and not (
        main[name] == all_main if all_main and plain(name) else 2 * main[name] > all_main or 2 * dense[name] > all_dense)}
    left = [x for x in parts if dropped.isdisjoint(x[3])]
    in_article = any(inside for _, inside, _, _ in left)
    # The first text may be a little less dense than what follows.
    usual = size[content].mean() if content.any() else 0
    start = next((names for n, inside, _, names in left if (inside if in_article else 2 * n >= usual)), NONE)
    return dropped | follows - start


def container(regions: list[Region], dense: np.ndarray, filled: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Which regions belong to the smallest container around all ``dense`` ones.

    An article is never divided.  Elsewhere, a container with text of its own
    (``own``), or with ``filled`` parts that look alike, isn't divided either."""
    held, filled = dense.astype(int), filled.copy()
    parts = [[] for _ in regions]
    for r in range(len(regions) - 1, 0, -1):
        held[regions[r].parent] += held[r]
        filled[regions[r].parent] |= filled[r]
        if filled[r]:
            parts[regions[r].parent].append(r)
    top = int(np.flatnonzero(held == held[0])[-1])
    above = top
    while above:
        above = regions[above].parent
        if regions[above].tag in ("article", "main"):
            top = above
    above = top
    while above:
        here, above = regions[above], regions[above].parent
        if own[above] and here.tag not in ("article", "main") or sum(here.like(regions[x]) for x in parts[above]) > 1:
            top = above
        else:
            break
    inside = np.zeros(len(regions), bool)
    inside[top] = True
    for r in range(top + 1, len(regions)):
        inside[r] = inside[regions[r].parent]
    return inside


def main_text(html: str) -> str:
    parser = Lines()
    try:
        parser.feed(html)
        parser.close()
    except AssertionError:  # a marked section that HTML doesn't have
        parser = Lines()
        parser.feed(html.replace("<![", "&lt;!["))
        parser.close()
    lines, size, content = measure(parser.lines, names_to_drop(parser.lines))
    if not lines:
        return ""
    region, n = np.array([x.region for x in lines]), len(parser.regions)
    total, dense = np.bincount(region, size, n), np.bincount(region, size * content, n)
    linked = np.bincount(region, [len(" ".join(x.links)) for x in lines], n)
    links = np.bincount(region, [len(x.links) for x in lines], n)
    menu = (links >= MENU_LINKS) & (linked < MENU_LINK_CHARS * links) & (10 * linked >= 9 * total)
    menu &= [x.tag not in ("article", "main") for x in parser.regions]
    kept = (2 * dense >= total) & (total > 0) & ~menu
    kept[total.argmax()] = True
    text = (total > 0) & ~menu
    kept |= container(parser.regions, kept, text, text) & ~menu
    return "\n".join(x.text for x, r in zip(lines, region) if kept[r])


def extract(pages: DataFrame, html: str = "html", key: str = "page_id") -> DataFrame:
    """``pages`` without the markup, with ``text`` and ``n_chars``."""
    def work(batch: pa.RecordBatch) -> list:
        texts = [main_text((x.as_py() or b"").decode("utf-8", "replace")) for x in batch.column(1)]
        return [pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())]

    rows = carry(pages, html, key).withColumnRenamed("text", "html")
    return restore(per_batch(rows, ["row"], "text string, n_chars long", work), pages.drop(html), ["text", "n_chars"], html)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the folder's table."""
    return extract(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html"))
