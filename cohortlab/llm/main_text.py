"""The main text of web pages, by composite text density.

A page becomes a tree of its block elements. Parts that name themselves as menus,
notices, adverts or the like go first. The density of a node is its characters per
tag, adjusted for links: a menu has many tags and most of its text in links, an
article few of either. The node whose children's densities have the greatest sum
holds the article. Where a page marks its article, only nodes within it compete and
the whole of it is taken. Elsewhere, text beside that node is taken too where it is
as dense as the sparsest node between the article and the page's body.

Odd input: a null or empty page, and one without text, gives an empty text. Broken
markup is read as browsers read it: open elements end with their parents. Repeated
rows give a row each. Columns other than those asked for are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.sources.tables import read_table

#: Elements whose content isn't markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold main text.
UNWANTED = RAW | frozenset("""aside audio button canvas dialog fieldset footer form nav noscript
    object select svg template video""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that mark an article, the surest first.
MARKS = ("article", "main")
#: Elements that begin and end a block of text.
BLOCKS = UNWANTED | HEADINGS | frozenset("""address article blockquote body caption center dd details
    div dl dt figcaption figure header hgroup hr html li main ol p pre section summary table tbody
    td tfoot th thead tr ul""".split())
#: An element of the first kind ends open ones of the second, where it stands in them.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("td", "th", "tr"),
        "td": ("td", "th"), "th": ("td", "th"),
        **dict.fromkeys(("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody", "tfoot"))}
#: Words in an element's id, class or role that tell what it is.
NAMES = frozenset("""ad ads advert advertisement adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer gdpr
    login menu menubar modal nav navbar navigation newsletter notice notices pagination popup promo
    promotion related respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split())
#: Whole names of a page's header, whose single words also occur in articles.
HEADERS = frozenset("header masthead page-header site-header top-bar topbar".split())

TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?+)*+)>""")
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]*))?""")


def is_named_unwanted(written: str) -> bool:
    """Whether an element's attributes say that it isn't main text, or isn't shown."""
    attributes = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(written)}
    said = " ".join(attributes.get(a, "") for a in ("id", "class", "role"))
    words = re.findall("[A-Z]?[a-z]+|[A-Z]+",
                       re.sub(r"(?i)\b(?:has|no|with|without)[-_]\w+", " ", said))
    return (not NAMES.isdisjoint(w.lower() for w in words) or "hidden" in attributes
            or not HEADERS.isdisjoint(said.lower().split())
            or re.search(r"(?i)display\s*:\s*none", attributes.get("style", "")) is not None)


class PageTree:
    """Block elements of a page, each after its parent, and its blocks of text."""

    def __init__(self, page: str):
        self.tags, self.parents, self.unwanted, self.links = ["body"], [-1], [False], [0]
        self.texts: list[tuple[int, str, int]] = []  # node, text, characters in links
        self.open, self.names = [0], Counter()
        self.said: list[tuple[str, bool]] = []  # text of the current block, whether in a link
        self.link: int | None = None  # the node in which a link is open
        self.read(page)
        self.end_block()

    def read(self, page: str) -> None:
        """One pass over the page. What has no end reaches to the end of the page."""
        at = 0
        while at < len(page):
            mark = page.find("<", at)
            self.say(page[at:mark if mark >= 0 else None])
            if mark < 0:
                return
            tag = TAG.match(page, mark)
            if tag:
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self.end_tag(name)
                    continue
                self.start_tag(name, tag[3])
                end = name in RAW and re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
                at = len(page) if end is None else end.start() if end else at
            elif re.match("<(?:[!?]|/.|[a-zA-Z])", page[mark:mark + 3], re.S):
                ending = "-->" if page.startswith("<!--", mark) else ">"
                end = page.find(ending, mark + 2)
                at = end + len(ending) if end >= 0 else len(page)
            else:
                self.say("<")
                at = mark + 1

    def say(self, text: str) -> None:
        self.said.append((unescape(text), self.link is not None))

    def end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.said).split())
        if text:
            linked = sum(len(t) for t, is_link in self.said if is_link)
            self.texts.append((self.open[-1], text, min(linked, len(text))))
        self.said = []

    def leave(self) -> None:
        node = self.open.pop()
        self.names[self.tags[node]] -= 1
        if self.link == node:
            self.link = None

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.link = self.open[-1]
            self.links[self.link] += 1
        elif tag == "br":
            self.said.append((" ", False))
        if tag not in BLOCKS or tag in ("html", "body"):
            return
        self.end_block()
        if self.tags[self.open[-1]] == "p" or (tag in HEADINGS
                                               and self.tags[self.open[-1]] in HEADINGS):
            self.leave()
        while self.tags[self.open[-1]] in ENDS.get(tag, ()):
            self.leave()
        if tag == "hr":
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.unwanted.append(tag in UNWANTED or is_named_unwanted(attributes))
        self.links.append(0)
        self.open.append(len(self.tags) - 1)
        self.names[tag] += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if self.names[tag] > 0:
            self.end_block()
            while self.names[tag] and self.tags[self.open[-1]] != tag:
                self.leave()
            self.leave()


def wanted_nodes(page: PageTree) -> list[bool]:
    """Which nodes may hold main text. An element around a marked article is kept
    whatever it is called. Of an article's own header, the headings are kept."""
    nodes = range(1, len(page.tags))
    around = [tag in MARKS and not unwanted for tag, unwanted in zip(page.tags, page.unwanted)]
    for i in reversed(nodes):
        around[page.parents[i]] |= around[i]
    whole, headings, nothing = range(3)
    kept, in_article = [whole] * len(page.tags), [False] * len(page.tags)
    for i in nodes:
        tag, up = page.tags[i], page.parents[i]
        in_article[i] = in_article[up] or tag in MARKS
        kept[i] = kept[up]
        if page.unwanted[i] and not around[i]:
            kept[i] = nothing
        elif tag == "header" and not around[i]:
            kept[i] = max(kept[i], headings if in_article[i] else nothing)
        elif tag in HEADINGS and kept[i] == headings:
            kept[i] = whole
    return [k == whole for k in kept]


def density(chars: int, linked: int, tags: int, links: int, body_linked: float) -> float:
    """Composite text density: characters per tag, the lower the more of them stand
    in links. ``body_linked`` is the share of linked characters in the whole page."""
    plain = max(chars - linked, 1)
    base = log(chars / plain * linked + body_linked * chars + e)
    spread = chars / max(linked, 1) * tags / max(links, 1)
    return chars / tags * log(max(spread, 1)) / base


def main_text(html: str | None) -> str:
    """The blocks of the article, one a line, white space within them as one space."""
    page = PageTree(html or "")
    wanted, n = wanted_nodes(page), len(page.tags)
    texts = [t for t in page.texts if wanted[t[0]]]
    if not texts:
        return ""
    own = [[0, 0, 1 + links, links] for links in page.links]  # characters, in links, tags, links
    for node, text, linked in texts:
        own[node][0] += len(text)
        own[node][1] += linked
    below = [list(counts) for counts in own]
    for i in range(n - 1, 0, -1):
        if wanted[i]:
            below[page.parents[i]] = [a + b for a, b in zip(below[page.parents[i]], below[i])]
    body_linked = below[0][1] / below[0][0]
    dense = [density(*counts, body_linked) for counts in below]
    alone = [density(*counts, body_linked) for counts in own]
    sums = list(alone)
    for i in range(1, n):
        if wanted[i]:
            sums[page.parents[i]] += dense[i]

    def within(roots: set[int]) -> list[bool]:
        inside = [i in roots for i in range(n)]
        for i in range(1, n):
            inside[i] |= inside[page.parents[i]]
        return inside

    for mark in MARKS:
        marked = {i for i in range(n) if page.tags[i] == mark and wanted[i] and below[i][0]}
        if marked:
            break
    inside = within(marked or {0})
    best = max((i for i in range(n) if inside[i] and wanted[i]), key=lambda i: (sums[i], -i))
    path = [best]
    while path[-1]:
        path.append(page.parents[path[-1]])
    if marked:
        taken = within({next(i for i in reversed(path) if i in marked)})
        return "\n".join(text for node, text, _ in texts if taken[node])
    least = min(dense[i] for i in path)
    passed = set(path[1:])
    taken = within({best} | {i for i in range(1, n) if page.parents[i] in passed
                             and i not in passed and dense[i] >= least})
    return "\n".join(text for node, text, _ in texts
                     if taken[node] or (node in passed and alone[node] >= least))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in ``text_col``."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    return pages.withColumn(text_col, extract(html_col))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, base_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).select("page_id", "url", "text",
                                           F.length("text").cast("long").alias("n_chars"))
