"""Main text of web pages by minimum cut.

A page is cut into blocks of text. What a block and its place in the page say for
and against its being content become capacities to a source and a sink; blocks that
are neighbours, in the text or in the document tree, are tied by further capacities.
The minimum cut then parts content from boilerplate: a short line goes with its
surroundings, unless it has a strong reason not to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|</?[a-zA-Z!?][^>]*>""", re.S)
ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
WORD = re.compile(r"[a-z]+")
CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
UNSEEN = set("script style noscript template textarea svg math iframe object canvas audio video head title select datalist".split())
RAW = set("script style textarea title".split())
#: Elements that a new one of the same kind ends.
CLOSED_BY_SAME = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("article aside body div footer form header main nav ol section table td th ul dl blockquote".split())

BOILERPLATE = set("nav footer aside form button menu dialog".split())
#: Words of class, id or role that name boilerplate. A name made up of them and of
#: STRUCTURE is clear; beside other words (`tag-search`) they are only a hint.
NOISE = set("ad ads advert advertisement advertisements adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
            "copyright disqus footer gdpr login menu modal nav navbar navigation newsletter overlay pagination popup promo promotion related "
            "replies reply respond search share sharing signup social sponsor sponsored subscribe subscription tags toolbar widget "
            "complementary contentinfo alert dialog notice notification".split())
#: Words that name it only if none of content stands beside them.
SURROUNDINGS = set("header masthead sidebar side secondary bottom top".split())
STRUCTURE = set("area bar block box bottom button buttons container content form global group inner item items left link links list main message "
                "page panel post posts right section site top wrap wrapper".split())
#: A name that begins with these says what an element lacks or is like (`no-sidebar`).
STATES = set("no not without has with is".split())
CONTENT = set("article articlebody body content entry main post story text".split())

#: Capacities, in hundredths.
INSIDE_CONTENT, INSIDE_NOISE, INSIDE_HINT = 400, 1500, 60
TIE_SIBLING, TIE_NEAR, TIE_FAR = 150, 60, 10


@dataclass(slots=True)
class Element:
    tag: str
    number: int
    noise: bool
    hint: bool
    content: bool
    linked: bool
    #: Numbers of the block-level elements around it, innermost first, and the tag of that.
    home: tuple[int, int, int, str]


@dataclass(slots=True)
class Block:
    """Text between two breaks, with the elements around it."""

    parent: int
    grandparent: int
    noise: bool
    hint: bool
    content: bool
    heading: bool
    parts: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _hints(attributes: str) -> tuple[bool, bool, bool]:
    """Whether attributes name boilerplate for certain, whether they hint at it, and
    whether they name content."""
    clear = hint = content = surroundings = False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True, False, False
        if name not in ("class", "id", "role", "itemprop"):
            continue
        for given in value.split():
            words = WORD.findall(CAMEL.sub(" ", given).lower())
            if not words or words[0] in STATES:
                continue
            if named := NOISE.intersection(words):
                clear |= named | STRUCTURE >= set(words)
                hint = True
            else:
                content |= not CONTENT.isdisjoint(words)
                surroundings |= not SURROUNDINGS.isdisjoint(words)
    return clear or surroundings and not content, hint and not content, content


def blocks_of(html: str) -> list[Block]:
    """The blocks of a page that have text, in order. Missing end tags are made up
    for, and stray ones ignored."""
    stack = [Element("", 0, False, False, False, False, (0, 0, 0, ""))]
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    last = html.rfind(">")
    found: list[Block] = []
    block: Block | None = None
    numbers, at = 0, 0

    def add(text: str) -> None:
        nonlocal block
        if not text or text.isspace() and block is None:
            return
        top = stack[-1]
        if block is None:
            _, parent, grandparent, home = top.home
            block = Block(parent, grandparent, top.noise, top.hint, top.content, home in ("h1", "h2", "h3"))
            found.append(block)
        block.parts.append(text)
        if top.linked:
            block.link_chars += len(text)

    def close(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    while at < len(html):
        tag = TAG.search(html, at) if at <= last or html.find("<!--", at) >= 0 else None
        if tag is None:
            add(html[at:])
            break
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            block = None
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1) if opened[name] else ():
                if stack[depth].tag == name:
                    close(depth)
                    break
                if name in INLINE and stack[depth].tag not in INLINE:
                    break
            continue
        if name in UNSEEN:
            if not tag[3].endswith("/") and name not in endless:
                end = re.compile(rf"</{re.escape(name)}\s*>" if name != "head" else r"</head\s*>|(?=<body[\s>])", re.I).search(html, at)
                at = end.end() if end else len(html) if name in RAW else at
                if end is None:
                    endless.add(name)
            continue
        if name in VOID:
            continue
        if same := CLOSED_BY_SAME.get(name) or (name not in INLINE and {"p"}):
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in same:
                    close(depth)
                    break
                if stack[depth].tag in SCOPES:
                    break
        top, numbers = stack[-1], numbers + 1
        noise, hint, content = _hints(tag[3]) if tag[3] and name not in ("html", "body") else (False, False, False)
        noise |= name in BOILERPLATE or name == "header" and not top.content
        content |= name in ("article", "main")
        home = top.home if name in INLINE else (numbers, *top.home[:2], name)
        stack.append(Element(name, numbers, top.noise or noise, top.hint or hint, top.content or content and not noise, top.linked or name == "a", home))
        opened[name] += 1
    for b in found:
        b.text = " ".join(unescape("".join(b.parts)).split())
    return [b for b in found if b.text]


def evidence(block: Block) -> tuple[int, int]:
    """Capacities of a block for content and for boilerplate."""
    size = len(block.text)
    linked = min(1.0, block.link_chars / size)
    content = min(size, 400) // 2 * (1 - linked) + (100 if block.text[-1] in ".!?…:;\"”»" else 0) + 100 * block.heading
    boilerplate = 120 + 400 * linked
    return int(content + INSIDE_CONTENT * block.content), int(boilerplate + INSIDE_NOISE * block.noise + INSIDE_HINT * (block.hint and not block.noise))


def minimum_cut(excess: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source. `excess` is a node's capacity from the
    source less that to the sink; ties are (node, node, capacity). Flow goes along
    shortest paths, all of one length at a time."""
    arcs: list[list[int]] = [[] for _ in excess]
    ends, left = [], []
    for a, b, capacity in ties:
        arcs[a].append(len(ends))
        arcs[b].append(len(ends) + 1)
        ends += (b, a)
        left += (capacity, capacity)
    excess = list(excess)
    while True:
        level = [0 if e > 0 else -1 for e in excess]
        reached = [n for n, e in enumerate(excess) if e > 0]
        for node in reached:
            for arc in arcs[node]:
                if left[arc] and level[ends[arc]] < 0:
                    level[ends[arc]] = level[node] + 1
                    reached.append(ends[arc])
        if not any(excess[node] < 0 for node in reached):
            return [x >= 0 for x in level]
        tried = [0] * len(excess)
        for source in [n for n in reached if excess[n] > 0]:
            path: list[int] = []
            node = source
            while excess[source] > 0:
                if excess[node] < 0:
                    flow = min(excess[source], -excess[node], *(left[arc] for arc in path))
                    excess[source] -= flow
                    excess[node] += flow
                    for arc in path:
                        left[arc] -= flow
                        left[arc ^ 1] += flow
                    path, node = [], source
                    continue
                while tried[node] < len(arcs[node]):
                    arc = arcs[node][tried[node]]
                    if left[arc] and level[ends[arc]] == level[node] + 1:
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = ends[path.pop() ^ 1]
                    tried[node] += 1
                    continue
                path.append(arc)
                node = ends[arc]


def main_text(html: str | None) -> str:
    """The text of the content blocks of a page, joined by spaces."""
    blocks = blocks_of(html or "")
    ties, siblings = [], {}
    for i, b in enumerate(blocks):
        if i:
            a = blocks[i - 1]
            near = a.noise == b.noise and a.content == b.content
            ties.append((i - 1, i, TIE_FAR if not near else TIE_SIBLING if a.parent == b.parent else TIE_NEAR))
        last = siblings.get(b.parent)
        if last is not None and last < i - 1 and blocks[last].noise == b.noise:
            ties.append((last, i, TIE_NEAR))
        siblings[b.parent] = i
    kept = minimum_cut([c - b for c, b in map(evidence, blocks)], ties)
    return " ".join(b.text for b, keep in zip(blocks, kept) if keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(html.as_py()) for html in batch.column("html")], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the `html` of pages by `text`, the main text: no menus, headers,
    footers, sidebars, notices, adverts, forms or reader comments. Character
    references are decoded and white space is single. A null or empty page, or one
    without content, has an empty text. Other columns stay; one called text goes."""
    rows = pages.drop("text").select(*(c for c in pages.columns if c not in ("text", "html")), F.col("html").cast("string").alias("html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "html")
    return rows.mapInArrow(_extract, f"{schema}, text string" if schema else "text string")
