"""The main text of web pages, found by scoring the page's containers.

Each paragraph passes points for its length and commas to the containers around it, fewer to those
further out, and a container's points are discounted by the share of its text that stands in
links.  The best container is kept with those siblings that also hold text; menus, adverts,
comments and the like are left out before.  What an element is called does not settle that alone:
one that the main text stands in is its wrapper, whatever its name, and a part of an article that
reads like text stays if its name may as well be its subject.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.common import with_package

#: A comment or declaration, a tag (which ends before the next "<" at the latest), or text.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*)>?|[^<]+|<", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: "with-sidebar" and the like say what stands beside the text, not what surrounds it.
_BESIDE = re.compile(r"\b(?:with|without|has|no)[-_]\w+")
_HIDDEN = re.compile(r"""\shidden(?=[\s/=>]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)

#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp noembed noframes iframe".split())
#: Elements that are never main text.
UNREAD = RAW | frozenset("noscript template button select dialog svg math object canvas audio video".split())
#: Elements that surround the main text, unless it stands in them.
DROPPED = UNREAD | frozenset("nav header footer aside form menu head".split())
#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that an element of the same sort, or any other block for a paragraph, ends.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
#: Where such an end stops.
SCOPES = frozenset("html body table ul ol dl article section main div blockquote td th li figure".split())
#: Elements that hold the main text as a whole.
_WHOLE = frozenset({"article", "main"})
#: Blocks that pass their points to the container around them.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th summary address".split())
#: Share of links in the text of a sibling that is kept.
MAX_LINKED = 0.3
#: What the points of a region are multiplied by in an article or main element, in an element named as surrounding
#: the main text, among readers' replies, and in ``PARTS``, which hold main text only as articles.
IN_WHOLE, IN_AROUND, IN_REPLIES, IN_PART = 10.0, 0.25, 0.1, 0.0
PARTS = frozenset("nav header footer aside menu".split())
REPLIES = frozenset("comment comments disqus respond replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Points that a part of an article needs to stay in spite of a name with a word of ``SUBJECTS``.
MIN_PARAGRAPH, MIN_SECTION = 2.0, 4.0
#: Share of the best article's score that another article beside it needs if it has links.
MIN_ARTICLE = 0.2
#: Words in a class, id or role that mark what surrounds the main text.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar aside widget related recommended "
    "share sharing social newsletter subscribe subscription signup login cookie cookies consent gdpr notice notices alert popup modal overlay paywall comment comments disqus respond replies toolbar pagination pager skip "
    "complementary contentinfo search".split()
)
#: Those of them that also name what a text is about, as in "social-history".
SUBJECTS = frozenset("alert banner consent header menu navigation notice notices promotion search share sharing social subscription".split())


@dataclass(eq=False)
class Node:
    """An element that can hold blocks; ``parts`` are its blocks of text and child nodes in page order.

    ``around`` says by which words it surrounds the main text; an element that has any is left out.
    ``names`` holds those of an article or main element, which stays, and ``subject`` says that the
    name has other words too.
    """

    tag: str
    parent: Node | None = None
    around: frozenset[str] = frozenset()
    unread: bool = False
    names: frozenset[str] = frozenset()
    subject: bool = False
    parts: list = field(default_factory=list)
    points: float = 0.0
    chars: int = 0
    linked: int = 0


def _around(attributes: str) -> tuple[frozenset[str], bool]:
    """The words that mark an element as surrounding the main text, and whether its name has others."""
    if not attributes or attributes.isspace():
        return frozenset(), False
    names = _BESIDE.sub(" ", " ".join(x.strip("\"'") for x in _NAMED.findall(attributes)))
    words = set(re.findall("[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
    found = AROUND & words
    return found | {"hidden"} if _HIDDEN.search(attributes) else found, words > found


def parse(html: str) -> Node:
    """The tree of a page's block elements, with their text decoded and white space collapsed."""
    root = node = Node("html")
    text: list[str] = []
    linked = link = 0
    # The open elements below the root, and for each tag the places of its own among them, counted from 1.
    path: list[Node] = []
    places: dict[str, list[int]] = defaultdict(list)

    def flush() -> None:
        nonlocal linked
        if text and (block := " ".join("".join(text).split())):
            node.parts.append(block)
            node.chars += len(block)
            node.linked += min(linked, len(block))
        text.clear()
        linked = 0

    def close(tags: tuple[str, ...], until: frozenset[str] = frozenset()) -> None:
        """Leave the innermost open element of ``tags``, unless one of ``until`` is nearer."""
        nonlocal node
        innermost = lambda names: max((places[x][-1] for x in names if places[x]), default=0)
        if (at := innermost(tags)) > innermost(until):
            while len(path) >= at:
                node = path.pop()
                places[node.tag].pop()
            node = node.parent

    at, end = 0, len(html)
    while at < end:
        match = _TOKEN.match(html, at)
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            if match[0][0] != "<" or match[0] == "<":
                if not node.unread:
                    text.append(unescape(match[0]) if "&" in match[0] else match[0])
                    linked += len(match[0]) if link else 0
        elif match[1]:
            if tag == "a":
                link = 0
            elif tag in BLOCKS or tag in DROPPED:
                flush()
                close((tag,), frozenset() if tag in ("html", "body") else _WHOLE - {tag})
        elif tag == "a":
            link = 1
        elif tag in RAW:
            ending = re.compile(f"</{tag}[^>]*>?", re.IGNORECASE).search(html, at)
            at = ending.end() if ending else end
        elif tag in EMPTY:
            text.append(" ")
            if tag == "hr":
                flush()
        elif tag in ("html", "body"):
            flush()
        elif tag in BLOCKS or tag in DROPPED:
            flush()
            if tag in BLOCKS:
                close(("p",), SCOPES)
            if tag in CLOSES:
                close(CLOSES[tag], SCOPES - set(CLOSES[tag]))
            around = frozenset({tag}) if tag in DROPPED else frozenset()
            names, subject = _around(match[3])
            child = Node(tag, node, around if tag in _WHOLE else around | names, node.unread or tag in UNREAD, names, subject)
            node.parts.append(child)
            node = child
            path.append(child)
            places[tag].append(len(path))
    flush()
    return root


def _points(node: Node) -> float:
    """For the blocks of text that stand in the node itself."""
    return sum(1 + x.count(",") + min(len(x) / 100, 3) for x in node.parts if isinstance(x, str))


def _keep_wrappers(root: Node) -> None:
    """Clear ``around`` of the elements that the main text stands in.

    Articles, main elements and those with ``around`` part the page into regions, and the one with
    the most points has the main text.  Where that is one of several boxes named alike, as page
    builders make them, the name says nothing about the others either.
    """
    # By its outermost node, each region's points, characters, linked characters and weight.
    regions = {root: [0.0, 0, 0, 1.0]}
    waiting: list[tuple[Node, Node, frozenset[float]]] = [(root, root, frozenset())]
    while waiting:
        node, outermost, weights = waiting.pop()
        if node.around or node.tag in _WHOLE:
            outermost = node
            if node.tag in _WHOLE:
                weights = weights - {IN_PART} | {IN_WHOLE}
            if node.around:
                weights |= {IN_AROUND}
                weights |= {IN_PART} if node.tag in PARTS else set()
                weights |= {IN_REPLIES} if node.around & REPLIES else set()
            # An article that nothing surrounds is the page's main text even if it is empty.
            regions[node] = [float(weights == {IN_WHOLE}), 0, 0, prod(weights)]
        region = regions[outermost]
        region[0] += _points(node)
        region[1] += node.chars
        region[2] += node.linked
        waiting += [(x, outermost, weights) for x in reversed(node.parts) if isinstance(x, Node)]
    score = lambda points, chars, linked, weight: points * weight * (1 - linked / max(1, chars))
    node = max(regions, key=lambda x: score(*regions[x]))
    while node and not node.around:
        node = node.parent
    if not node:
        return
    box, names = node, node.around
    while node:
        node.around = frozenset()
        node = node.parent
    others = [root]
    while others:
        node = others.pop()
        if node.around <= names:
            node.around = frozenset()
        others += [x for x in node.parts if isinstance(x, Node) and x is not box]


def _keep_article_parts(root: Node) -> None:
    """Within articles and main elements, keep the headings of their header, and the parts that ``SUBJECTS`` describes."""
    inside, waiting = [], [(root, False)]
    while waiting:
        node, within = waiting.pop()
        within = within or node.tag in _WHOLE
        if within:
            inside.append(node)
        waiting += [(x, within) for x in node.parts if isinstance(x, Node)]
    # Points, characters and linked characters of each node with all that stands in it.
    sums: dict[Node, list[float]] = defaultdict(lambda: [0.0, 0, 0])
    for node in reversed(inside):
        own = sums[node]
        own[:] = own[0] + _points(node), own[1] + node.chars, own[2] + node.linked
        if node.parent:
            sums[node.parent][:] = map(sum, zip(sums[node.parent], own))
    for node in inside:
        if node.around == {"header"} and node.tag not in PARAGRAPHS and (headings := _headings(node)):
            node.around, node.parts, node.chars, node.linked = frozenset(), headings, 0, 0
            for heading in headings:
                heading.parent = node
        elif node.around and node.around <= SUBJECTS and node.subject and node.tag not in DROPPED:
            points, chars, linked = sums[node]
            if points >= (MIN_PARAGRAPH if node.tag in PARAGRAPHS else MIN_SECTION) and linked <= MAX_LINKED * chars:
                node.around = frozenset()


def _headings(root: Node) -> list[Node]:
    """The outermost headings in ``root`` that no other ``around`` leaves out, in page order."""
    waiting, found = [root], []
    while waiting:
        node = waiting.pop()
        if node.tag in HEADINGS:
            found.append(node)
        else:
            waiting += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.around]
    return found


def _descend(root: Node) -> Iterator[Node]:
    """The nodes that are not left out, in page order."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        yield node
        waiting += [x for x in reversed(node.parts) if isinstance(x, Node) and not x.around]


def _text(nodes: list[Node]) -> list[str]:
    waiting, blocks = list(reversed(nodes)), []
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            blocks.append(part)
        elif not part.around:
            waiting += reversed(part.parts)
    return blocks


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, with an empty line between them."""
    root = parse(html or "")
    _keep_wrappers(root)
    _keep_article_parts(root)
    nodes = list(_descend(root))
    for node in nodes:
        if not (points := _points(node)):
            continue
        holder, share = (node.parent if node.tag in PARAGRAPHS else node), 1.0
        while holder and share > 0.05:
            holder.points += points * share
            holder, share = holder.parent, share / 2
    for node in reversed(nodes):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
    score = lambda node: node.points * (1 - node.linked / max(1, node.chars))
    best = max((node for node in nodes if node.tag not in PARAGRAPHS), key=score)
    whole = best
    while whole and whole.tag not in _WHOLE:
        whole = whole.parent
    if whole:
        return "\n\n".join(_text([x for x in whole.parent.parts if x is whole or _goes_with(x, whole, score)]))
    if not best.parent:
        return "\n\n".join(_text([best]))
    beside = [x for x in best.parent.parts if isinstance(x, str) or x is best or x.linked <= MAX_LINKED * x.chars]
    return "\n\n".join(_text(beside))


def _goes_with(other: Node | str, whole: Node, score: Callable[[Node], float]) -> bool:
    """Whether ``other`` is a further article of the page's main text, not a teaser or a reply."""
    if isinstance(other, str) or other.tag != whole.tag or other.around or not other.names <= whole.names:
        return False
    return not other.linked or (other.linked <= MAX_LINKED * other.chars and score(other) >= MIN_ARTICLE * score(whole))


def page_texts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, and ``n_chars``, its code points.

    Null, empty and textless pages have an empty text, and an empty table gives an empty result.  Repeated rows give equal texts; columns
    named ``text`` or ``n_chars`` that were there before are overwritten.
    """
    rows = with_package(pages).withColumn("text", _extracted(F.col(html_col)))
    return rows.withColumn("n_chars", F.char_length("text").cast("bigint"))


def _extracted(html: Column) -> Column:
    def run(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([main_text(x) for x in batch], dtype="object")

    return F.pandas_udf(run, "string")(html)
