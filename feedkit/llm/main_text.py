"""The main text of web pages, by boosted trees over the elements of each page.

Each element gets features: its depth and place among its siblings, how much text its
subtree holds, how dense that text is in tags and links, and the words of its tag name,
class, id and role and of those around it. The trees say how likely the element belongs
to the article. A page is then decoded from the leaves up, under one rule: below an
element that is left out, everything is left out.

There is no hand-labelled data. The trees are trained on pages that mark their article
themselves (``<article>``, ``<main>``, ``role=main`` or ``itemprop=articleBody``), on a
sample of about TRAINING_PAGES of them. Comments, adverts, menus and notices inside the
mark count as left out. Half of the sample is learnt from with the mark hidden, so that
the trees can tell the article of a page without one.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkit.llm.boosting import BoostedTrees
from feedkit.llm.tables import in_sample, short_batches

TRAINING_PAGES = 500
TOKEN_SLOTS = 32
PAGES_AT_ONCE = 200

# Elements whose content is never text of the page.
SILENT = frozenset(
    "script style noscript iframe textarea button head label fieldset nav menu aside header footer dialog".split()
)
RAW = r"script|style|noscript|iframe|textarea"
# These are left out too, but only up to their own end tag: without one, what follows is text of the page.
EMBEDDED = frozenset("template svg object canvas select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that don't begin a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
ENDS = {"p": "p", "li": "li", "body": "head"}  # what an element ends, if it is open
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE = frozenset(("article", "main", "articlebody"))
# A form with most of the page's text and one of these is the page itself, as some site software writes it.
PROSE = frozenset(("article", "main", "h1", "p"))
# Tags and words of class, id and role that name what is no part of the article around it.
ASIDE = frozenset(
    "ad ads advert adverts advertisement aside banner comment comments complementary cookie cookies disqus menu nav "
    "navigation newsletter notice promo related replies reply respond share sharing sidebar sponsored subscribe footer".split()
)


class Element:
    __slots__ = ("parent", "depth", "tag", "names", "items", "text", "links", "elements", "prose", "children", "place")

    def __init__(self, parent: int, depth: int, tag: str, names: tuple[str, ...], place: int):
        self.parent, self.depth, self.tag, self.names, self.place = parent, depth, tag, names, place
        self.items: list[str | int] = []  # texts and the numbers of child elements, in order
        self.text = self.links = self.elements = self.prose = self.children = 0


def parse(html: str) -> list[Element]:
    """The page's elements in order, the first being the page itself. Unclosed elements
    end with their parent; end tags that close nothing are ignored."""
    page = [Element(-1, 0, "", (), 0)]
    stack, at = [0], 0

    def add_text(text: str) -> None:
        if text:
            page[stack[-1]].items.append(unescape(text))

    for found in MARKUP.finditer(html):
        add_text(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if found[2]:
            for k in range(len(stack) - 1, 0, -1):
                if page[stack[k]].tag == tag:
                    if tag in EMBEDDED:
                        above = page[page[stack[k]].parent]
                        above.items.pop()
                        above.children -= 1
                        del page[stack[k] :]
                    del stack[k:]
                    break
            continue
        if tag in EMBEDDED and found[4].rstrip().endswith("/"):
            continue
        if tag in ENDS:
            for k in range(len(stack) - 1, 0, -1):
                if page[stack[k]].tag == ENDS[tag]:
                    del stack[k:]
                    break
                if page[stack[k]].tag not in INLINE and page[stack[k]].tag != "p":
                    break
        names = tuple(w for m in NAMES.finditer(found[4]) for w in re.findall(r"[a-z]+", (m[2] or m[3] or m[4] or "").lower()))
        above = page[stack[-1]]
        above.items.append(len(page))
        page.append(Element(stack[-1], above.depth + 1, tag, names, above.children))
        above.children += 1
        if tag not in VOID and not found[4].rstrip().endswith("/"):
            stack.append(len(page) - 1)
    add_text(html[at:])
    for k in range(len(page) - 1, -1, -1):  # children before parents
        e = page[k]
        e.text += sum(len(t.strip()) for t in e.items if isinstance(t, str))
        if e.tag == "a":
            e.links = e.text
        if k:
            above = page[e.parent]
            above.text, above.links, above.elements = above.text + e.text, above.links + e.links, above.elements + e.elements + 1
            above.prose += e.prose + (e.tag in PROSE)
    return page


def features(page: list[Element]) -> np.ndarray:
    """One row per element."""
    whole = page[0].text + 1
    tokens = np.zeros((len(page), 2 * TOKEN_SLOTS), dtype=np.float32)
    for k, e in enumerate(page):
        for name in (e.tag, *e.names):
            tokens[k, zlib.crc32(name.encode()) % TOKEN_SLOTS] = 1
        if k:  # what stands above, the page's own root left out
            tokens[k, TOKEN_SLOTS:] = np.maximum(tokens[e.parent, TOKEN_SLOTS:], tokens[e.parent, :TOKEN_SLOTS] * (e.parent > 0))
    own = np.array([
        (e.depth, e.place, page[e.parent].children if k else 1, e.children, np.log1p(e.text), e.text / whole,
         e.text / (page[e.parent].text + 1) if k else 1, e.links / (e.text + 1), e.text / (e.elements + 1))
        for k, e in enumerate(page)
    ], dtype=np.float32)
    return np.hstack((own, tokens))


def never_text(page: list[Element]) -> np.ndarray:
    """Which elements are left out whatever the trees say: those that HTML sets apart from the
    text, forms, and articles inside an article, which are its readers' replies."""
    out, inside = np.zeros(len(page), dtype=bool), np.zeros(len(page), dtype=bool)
    for k, e in enumerate(page[1:], 1):
        inside[k] = inside[e.parent] or page[e.parent].tag == "article"
        form = e.tag == "form" and not (e.prose and 2 * e.text > page[0].text)
        out[k] = form or e.tag in SILENT or (e.tag == "article" and inside[k])
    return out


def without_trees(page: list[Element]) -> np.ndarray:
    """Chances for when no page shows what an article is: all counts but small elements named
    like asides."""
    return np.array([2 * e.text > page[0].text or ASIDE.isdisjoint((e.tag, *e.names)) for e in page], dtype=float)


def marked_labels(page: list[Element]) -> np.ndarray | None:
    """Which elements to keep: those in the marked article but for asides, and those around
    it of whose text they are the most. None without a marked article."""
    inside, aside, text = np.zeros(len(page), dtype=bool), np.zeros(len(page), dtype=bool), np.zeros(len(page))
    never = never_text(page)
    for k, e in enumerate(page[1:], 1):
        names = {e.tag, *e.names}
        aside[k] = aside[e.parent] or never[k] or (inside[e.parent] and not ASIDE.isdisjoint(names))
        inside[k] = not aside[k] and (inside[e.parent] or not ARTICLE.isdisjoint(names))
    if not inside.any():
        return None
    for k in range(len(page) - 1, 0, -1):
        text[k] += inside[k] * sum(len(t.strip()) for t in page[k].items if isinstance(t, str))
        text[page[k].parent] += text[k]
    return inside | (~aside & (text * 2 > [e.text for e in page]))


def hide_marks(page: list[Element]) -> None:
    """Make the marked article an element like others."""
    for e in page:
        e.tag = "div" if e.tag in ARTICLE else e.tag
        e.names = tuple(n for n in e.names if n not in ARTICLE)


def decode(page: list[Element], chance: np.ndarray) -> np.ndarray:
    """Which elements to keep: the likeliest choice in which nothing is kept below an
    element that is left out. Elements weigh by the text that they hold themselves."""
    weight = np.array([1 + sum(len(t) for t in e.items if isinstance(t, str)) for e in page])
    chance = np.clip(chance, 1e-6, 1 - 1e-6)
    keep, drop = weight * np.log(chance), weight * np.log(1 - chance)
    for k in range(len(page) - 1, 0, -1):
        above = page[k].parent
        keep[above] += max(keep[k], drop[k])
        drop[above] += drop[k]
    kept = (keep > drop) & ~never_text(page)
    for k, e in enumerate(page[1:], 1):
        kept[k] &= kept[e.parent]
    return kept


def text_of(page: list[Element], kept: np.ndarray) -> str:
    """Kept text in page order. Any white space, and the edge of a block, is one space."""
    parts: list[str] = []
    stack: list[tuple[int, int]] = [(0, 0)]
    while stack:
        k, i = stack.pop()
        e = page[k]
        if not kept[k]:
            parts.append(" " if e.tag not in INLINE else "")
            continue
        if i == 0 and e.tag not in INLINE:
            parts.append(" ")
        while i < len(e.items) and isinstance(e.items[i], str):
            parts.append(e.items[i])
            i += 1
        if i < len(e.items):
            stack += [(k, i + 1), (e.items[i], 0)]
        elif e.tag not in INLINE:
            parts.append(" ")
    return " ".join("".join(parts).split())


@short_batches
def train(pages: DataFrame, limit: int = TRAINING_PAGES) -> BoostedTrees | None:
    """Fit on about ``limit`` pages that mark their article, chosen by a hash of the page.
    None if no page does. Features are made in tasks; the driver gets those of the sample."""
    marked = pages.select("html").where(F.col("html").rlike(r"(?i)<(article|main)\b|articleBody|role=.?main"))
    share = min(1.0, limit / max(marked.count(), 1))
    chosen = marked.where(in_sample(share, "html")).distinct().limit(2 * limit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for html in batch.column("html").to_pylist():
                page = parse(html)
                labels = marked_labels(page)
                if labels is not None:
                    if zlib.crc32(html.encode()) % 2:
                        hide_marks(page)
                    yield pa.RecordBatch.from_pydict({"features": [features(page).tobytes()], "labels": [labels.astype(np.uint8).tobytes()]})

    rows = chosen.mapInArrow(run, "features BINARY, labels BINARY").collect()
    if not rows:
        return None
    labels = np.concatenate([np.frombuffer(r["labels"], np.uint8) for r in rows])
    return BoostedTrees().fit(np.concatenate([np.frombuffer(r["features"], np.float32) for r in rows]).reshape(len(labels), -1), labels)


@short_batches
def extract_main_text(pages: DataFrame) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    The text is empty for a null or empty page and for one without an article. If no page
    of the table marks its article, all text counts but for forms, menus, comments and the like,
    which are known by their names."""
    trees = train(pages)
    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType()),
                           T.StructField("n_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(at, PAGES_AT_ONCE)
                parsed = [parse(html or "") for html in batch.column("html").to_pylist()]
                count = np.cumsum([len(p) for p in parsed])
                chance = trees.predict(np.concatenate([features(p) for p in parsed])) if trees else np.concatenate([without_trees(p) for p in parsed])
                texts = [text_of(p, decode(p, c)) for p, c in zip(parsed, np.split(chance, count[:-1]))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=schema.names)

    return pages.select("page_id", "url", "html").mapInArrow(run, schema)
