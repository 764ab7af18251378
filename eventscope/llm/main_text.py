"""The main text of web pages by composite text density.

Every block of a page has a density: its characters for each tag in it, lowered
the more of them are links (Sun, Song and Liao, 2011).  Blocks that are named as
page furniture (menus, footers, adverts, forms, reader comments and the like) go
first.  Of the rest, the subtree whose children have the largest sum of densities
is the heart of the article.  Around it stay all of an enclosing ``article``,
headings, and blocks of prose that are not mostly links; outside an ``article`` or
``main``, only headings and other sections.

The text keeps every block of the article: character references decoded, white
space inside a block turned into single spaces, blocks joined by an empty line.

Defined results: a null or empty page, and one without text, has an empty text.
Unclosed tags, comments and scripts end where browsers end them, at the latest
with the page.  Repeated pages are extracted each; other columns are kept, and
ones called like the output columns replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from eventscope.llm.storage import schema_with

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*\Z)"
    r"|<(script|style|template|noscript|svg|iframe|textarea|select|title)\b[^>]*>(?:.*?</\1\s*>|.*\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|<[a-z][^>]*(?:>|\Z)",
    re.I | re.S,
)
_FURNITURE_TAGS = frozenset("nav header footer aside form menu dialog button head".split())
_FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer header masthead menu nav navbar navigation newsletter "
    "notice pagination popup promo related share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: names that parts of an article have too; there they count only for lists of links
_SHARED_NAMES = frozenset("header notice related social".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
    "ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ARTICLE = frozenset(("article", "main"))
_SECTIONS = _ARTICLE | {"section"}
_PROSE = _HEADINGS | _SECTIONS | frozenset("p pre blockquote ul ol dl table figure".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: a start tag of the key ends an open element of the value
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
         "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class _Block:
    __slots__ = ("tag", "parent", "parts", "chars", "tags", "link_chars", "link_tags", "gone",
                 "names", "prose", "density", "total")

    def __init__(self, tag: str, parent: _Block | None, gone: bool) -> None:
        self.tag, self.parent, self.gone = tag, parent, gone
        self.names: frozenset[str] = frozenset()
        self.prose = tag in _PROSE
        self.parts: list[str | _Block] = []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def _furniture_names(tag: str, attributes: str) -> frozenset[str]:
    if tag in _HEADINGS or tag in ("html", "body", "article", "main") or "=" not in attributes:
        return frozenset()
    names = " ".join(a or b or c for a, b, c in _NAME.findall(attributes)).lower()
    return _FURNITURE_NAMES.intersection(re.split(r"[^a-z]+", names))


def _in_article(block: _Block | None) -> bool:
    while block and block.tag not in _ARTICLE:
        block = block.parent
    return block is not None


def _drop_named(blocks: list[_Block]) -> None:
    """Mark the blocks that are furniture by name.  A name says nothing on a page where
    its blocks hold most of the unlinked text, unless an article is outside them."""
    if not any(b.names for b in blocks):
        return
    plain = {id(b): 0 if b.gone else b.chars - b.link_chars for b in blocks}
    links = {id(b): b.link_chars for b in blocks}
    articles = {id(b): b.tag in _ARTICLE and not b.gone for b in blocks}
    for b in reversed(blocks[1:]):
        links[id(b.parent)] += links[id(b)]
        plain[id(b.parent)] += plain[id(b)]
        articles[id(b.parent)] += articles[id(b)]
    for b in blocks:
        if b.names & _SHARED_NAMES and plain[id(b)] >= links[id(b)] and _in_article(b):
            b.names -= _SHARED_NAMES
    void = set()
    for name in frozenset().union(*(b.names for b in blocks)):
        under, held, inside, above = set(), 0, 0, set()
        for b in blocks:
            if b.parent and id(b.parent) in under:
                under.add(id(b))
            elif name in b.names:
                under.add(id(b))
                held += plain[id(b)]
                inside += articles[id(b)]
                while b := b.parent:
                    if b.tag in _ARTICLE:
                        above.add(id(b))
        if 2 * held > plain[id(blocks[0])] and articles[id(blocks[0])] <= inside + len(above):
            void.add(name)
    for b in blocks[1:]:
        b.gone = b.gone or b.parent.gone or not b.names <= void


def _blocks(page: str) -> list[_Block]:
    """The page's blocks, parents first."""
    top = here = _Block("body", None, False)
    blocks, links, at = [top], 0, 0

    def add(text: str) -> None:
        if text:
            here.parts.append(text)
            n = len(text) - text.count(" ")
            here.chars += n
            here.link_chars += n if links else 0

    for m in _MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[2]:
            if tag == "a":
                links = max(0, links - 1)
            elif tag not in _INLINE:
                open_ = here
                while open_.parent and open_.tag != tag:
                    open_ = open_.parent
                if open_.parent:
                    here, links = open_.parent, 0
        elif tag in _INLINE or tag in _VOID:
            here.tags += 1
            if tag == "br":
                here.parts.append(" ")
            elif tag == "hr":
                here.parts.append(_Block("hr", here, False))
            elif tag == "a":
                links += 1
                here.link_tags += 1
        else:
            if here.tag == "p":
                here = here.parent
            elif here.tag in _ENDS.get(tag, ()):
                here = here.parent
            links = 0
            child = _Block(tag, here, here.gone or tag in _FURNITURE_TAGS and not (tag == "header" and _in_article(here)))
            child.names = _furniture_names(tag, m[4] or "")
            here.parts.append(child)
            blocks.append(child)
            here = child
    add(page[at:])
    return blocks


def _measure(blocks: list[_Block]) -> None:
    for b in reversed(blocks):
        if b.parent and not b.gone:
            for field in ("chars", "tags", "link_chars", "link_tags"):
                setattr(b.parent, field, getattr(b.parent, field) + getattr(b, field))
            b.parent.prose |= b.prose
    body = blocks[0]
    link_share = body.link_chars / max(body.chars, 1)
    for b in reversed(blocks):
        if b.gone or not b.chars:
            continue
        plain = max(b.chars - b.link_chars, 1)
        base = math.log(b.chars / plain * b.link_chars + link_share * b.chars + math.e)
        odds = b.chars / max(b.link_chars, 1) * b.tags / max(b.link_tags, 1)
        b.density = b.chars / b.tags * math.log(max(odds, 1.0001)) / max(base, 1)
        b.total = b.total or b.density  # a block without inner blocks counts itself
        if b.parent:
            b.parent.total += b.density


def _text(chosen: list[_Block]) -> str:
    out: list[str] = []

    def walk(start: _Block) -> None:
        stack, run = [iter(start.parts)], []

        def close() -> None:
            if text := " ".join(unescape("".join(run)).split()):
                out.append(text)
            run.clear()

        while stack:
            part = next(stack[-1], None)
            if part is None:
                close()
                stack.pop()
            elif isinstance(part, str):
                run.append(part)
            else:
                close()
                if not part.gone:
                    stack.append(iter(part.parts))

    for block in chosen:
        walk(block)
    return "\n\n".join(out)


def _belongs(block: _Block, marked: bool) -> bool:
    """Whether a block beside the article's heart is part of the article; ``marked``
    if the heart is in an ``article`` or ``main`` that the block is not in."""
    if block.tag in _HEADINGS:
        return True
    if 2 * block.link_chars > block.chars:
        return False
    return block.tag in _SECTIONS if marked else block.prose


def main_text(page: str | None) -> str:
    """The article of one page."""
    blocks = _blocks(page or "")
    _drop_named(blocks)
    _measure(blocks)
    best = max((b for b in blocks if not b.gone), key=lambda b: b.total)
    if best.parent is None:
        return _text([best])
    node, marked = best, best.tag in _ARTICLE
    around = [best]
    while around[-1].parent:
        around.append(around[-1].parent)
    last_article = max((i for i, b in enumerate(around) if b.tag == "article"), default=0)
    for i, parent in enumerate(around[1:], 1):
        for b in parent.parts if i > last_article else ():
            if isinstance(b, _Block) and b is not node and not _belongs(b, marked):
                b.gone = True
        node, marked = parent, marked or parent.tag in _ARTICLE
    return _text([node])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without its column ``html``, with ``text`` and ``n_chars`` (the
    text's code points)."""
    source = pages.drop(*{"text", "n_chars"} - {html})
    kept = source.drop(html)
    names = kept.columns

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(c) for c in names),
                    pa.array(texts, pa.string()),
                    pa.array(map(len, texts), pa.int64()),
                ],
                [*names, "text", "n_chars"],
            )

    return source.mapInArrow(extract, schema_with(kept, "text string, n_chars long"))
