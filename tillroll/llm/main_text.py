"""Extract the main text of web pages by composite text density.

Elements that never belong to an article go first: menus, headers and footers of the
page, sidebars, notices, adverts, forms, scripts, styles and reader comments, known by
their tag, role or by a word of their class or id. Such a word, or a form, says nothing on
a page that has most of its text inside, as when one form spans the page. Inside an article it
counts only in a name without other words, and never on a heading or on a section whose id
repeats its heading, since such names come from the article's own words. Every other node has a density: its
characters per tag, lowered by the share of links. The node whose children's densities
have the largest sum is the heart of the article. The lowest density on the path from
there to the body is the threshold for the neighbours of the path: those belong to the
article that have at least half of their text in parts that reach it. So do a title
(``h1``) beside the path and, inside an ``article`` or ``main`` element, short paragraphs.

The text has one line per block: character references decoded, white space inside a
block turned into one space. NULL, empty and textless pages give an empty text.
Unclosed and misnested tags are repaired as browsers do where it affects blocks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import map_texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead title tr ul".split()
)
# Elements whose text is never part of an article.
DROPPED = set(
    "head script style noscript template nav aside footer button select textarea input iframe "
    "object svg canvas audio video dialog menu math".split()
)
# Words of a class, id or role that mark such elements. The tag ``form`` counts as one.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu "
    "nav navbar navigation breadcrumb breadcrumbs masthead footer sidebar aside complementary widget "
    "related recommended recommendations share sharing social comment comments commentlist reply "
    "replies respond disqus cookie cookies consent gdpr notice notices alert popup modal overlay "
    "newsletter subscribe subscription signup login search pagination pager copyright disclaimer "
    "contentinfo toolbar skip form".split()
)
# Words that mark such elements however much text they hold: long threads, adverts and consent notices.
NEVER_ARTICLE = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored comment comments commentlist reply "
    "replies respond disqus cookie cookies consent gdpr".split()
)
# Words that say nothing about what an element holds.
PLAIN_NAMES = set(
    "area article articles bar block blocks body bottom box button buttons card col column container content "
    "element entry footer form group grid header icon icons inline inner item items js left link links list main "
    "module outer page panel post posts right row section site slot stories story text thread title top unit "
    "widget wp wrap wrapper".split()
)
ARTICLE = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A start tag that ends an open element of the same group, if that lies in the same scope.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= {"tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPE = {"ul", "ol", "dl", "table", "select", "body", "html"}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _words(name: str) -> list[str]:
    return [w.lower() for w in NAME.findall(name)]


def _marks(names: list[str], inside: bool) -> set[str]:
    """The words of DROPPED_NAMES in these names; inside an article, only in names without other words."""
    found = set()
    for words in map(_words, names):
        hit = DROPPED_NAMES.intersection(words)
        if hit and (not inside or all(w in hit or w in PLAIN_NAMES for w in words)):
            found |= hit
    return found


class Page(HTMLParser):
    """The nodes of a page in document order, and its text in pieces."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents = ["html"], [-1]
        # The words of DROPPED_NAMES that each node has.
        self.named: list[set[str]] = [set()]
        # Whether each node is inside an article, and the words of its id.
        self.inside, self.ids = [False], [[]]
        self.open = [0]
        # (node, text); an empty text is the edge of a block.
        self.pieces: list[tuple[int, str]] = []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end({"p"}, SCOPE | {"button", "td", "th", "caption"})
        if tag in ENDS:
            self._end(ENDS[tag], SCOPE)
        if tag == "body":
            self._end({"head"}, set())
        names = [v for k, v in attrs if v and k in ("class", "id", "role")]
        inside = self.inside[self.open[-1]] or tag in ARTICLE
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.inside.append(inside)
        self.ids.append([w for k, v in attrs if v and k == "id" for w in _words(v)])
        named = set() if inside and tag in HEADINGS else _marks(" ".join(names).split(), inside)
        self.named.append(named | {"form"} if tag == "form" else named)
        node = len(self.tags) - 1
        if tag in BLOCKS:
            self.pieces.append((node, ""))
        elif tag == "br":
            self.pieces.append((self.open[-1], " "))
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag: str) -> None:
        # An inline end tag doesn't close the blocks that were opened inside the element.
        self._end({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.pieces.append((self.open[-1], data))

    def _end(self, tags: set[str], scope: set[str]) -> None:
        """Close the innermost open element of these tags, unless the scope ends before it."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in tags:
                if any(self.tags[n] in BLOCKS for n in self.open[at:]):
                    self.pieces.append((self.open[at], ""))
                del self.open[at:]
                return
            if tag in scope:
                return


def _forget_heading_ids(page: Page) -> None:
    """Clear the marks of sections in articles whose id repeats the words of their heading."""
    heading, texts = [0] * len(page.tags), {}
    for node in range(1, len(page.tags)):
        heading[node] = node if page.tags[node] in HEADINGS else heading[page.parents[node]]
    for node, text in page.pieces:
        if heading[node]:
            texts[heading[node]] = texts.get(heading[node], "") + text
    for node, text in texts.items():
        above = page.parents[node]
        if page.inside[above] and page.named[above] and not page.named[above] & NEVER_ARTICLE:
            if page.ids[above] and page.ids[above] == _words(text):
                page.named[above] = set()


def _meaningless(page: Page, dropped: list[bool]) -> set[str]:
    """The words whose elements hold at least half of the page's text outside links.

    ``dropped`` says which elements go whatever their words are.
    """
    if not any(page.named):
        return set()
    around: list[set[str] | None] = [set()]
    for node in range(1, len(page.tags)):
        above, own = around[page.parents[node]], page.named[node]
        if above is None or page.tags[node] == "a" or dropped[node] or own & NEVER_ARTICLE:
            around.append(None)
        else:
            around.append(above | own if own else above)
    held, total = Counter(), 0
    for node, text in page.pieces:
        if around[node] is not None and (size := len(text.strip())):
            total += size
            for word in around[node]:
                held[word] += size
    return {word for word, size in held.items() if 2 * size >= total}


def _densities(page: Page, dropped: list[bool]) -> tuple[list[float], list[int], list[int]]:
    """Link-adjusted characters per tag of every node, its characters, and those in links."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [1] * n, [0] * n
    in_link = [False] * n
    for node in range(1, n):
        in_link[node] = page.tags[node] == "a" or in_link[page.parents[node]]
        link_tags[node] = int(in_link[node])
    for node, text in page.pieces:
        if not dropped[node]:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for node in range(n - 1, 0, -1):
        if not dropped[node]:
            up = page.parents[node]
            for total in (chars, link_chars, tags, link_tags):
                total[up] += total[node]
    linked = link_chars[0] / max(chars[0], 1)
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags, strict=True):
        if not c:
            found.append(0.0)
            continue
        base = math.log(c / max(c - lc, 1) * lc + linked * c + math.e)
        ratio = c / max(lc, 1) * t / max(lt, 1)
        found.append(c / t * math.log(max(ratio, 1.0)) / max(math.log(base), 1.0) if base > 1 else c / t)
    return found, chars, link_chars


def main_text(html: str) -> str:
    """The article of one page, a line per block."""
    if not html:
        return ""
    page = Page(html)
    n, tags, parents = len(page.tags), page.tags, page.parents
    holds = [tag in ARTICLE or tag == "h1" for tag in tags]
    for node in range(n - 1, 0, -1):
        holds[parents[node]] |= holds[node]
    _forget_heading_ids(page)
    dropped, inside = [False] * n, page.inside
    for node in range(1, n):
        dropped[node] = tags[node] in DROPPED or (tags[node] == "header" and not inside[node])
        if tags[node] == "body" or (holds[node] and tags[node] != "header"):
            page.named[node] = set()
    meaningless = _meaningless(page, dropped)
    for node in range(1, n):
        dropped[node] |= dropped[parents[node]] or not page.named[node] <= meaningless
    density, chars, link_chars = _densities(page, dropped)
    sums = [0.0] * n
    for node in range(1, n):
        sums[parents[node]] += density[node]
    if not any(density):
        return ""
    best = max(range(n), key=lambda node: (sums[node], -node))
    path = [best]
    while parents[path[-1]] >= 0 and tags[path[-1]] != "body":
        path.append(parents[path[-1]])
    threshold, steps = min((density[node] for node in path if node), default=0.0), set(path[1:])
    # The characters of each node that lie in parts of at least this density.
    dense = [0] * n
    for node in range(n - 1, 0, -1):
        if density[node] >= threshold:
            dense[node] = chars[node]
        if not dropped[node]:
            dense[parents[node]] += dense[node]
    taken = [node == best for node in range(n)]
    for node in range(1, n):
        if parents[node] in steps and node not in path and chars[node]:
            title = holds[node] and tags[node] in ("h1", "header")
            short = inside[node] and tags[node] == "p" and 2 * link_chars[node] <= chars[node]
            taken[node] = title or short or 2 * dense[node] >= chars[node]
    for node in range(1, n):
        taken[node] |= taken[parents[node]]
    blocks, words = [], []
    for node, text in [*page.pieces, (0, "")]:
        if text:
            if taken[node] and not dropped[node]:
                words.append(text)
        elif words:
            blocks.append(" ".join("".join(words).split()))
            words = []
    return "\n".join(b for b in blocks if b)


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = map_texts(
        pages.select("page_id", "url", "html"),
        {"text": "string"},
        lambda htmls: [[main_text(h) for h in htmls]],
        text="html",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
