"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A classifier's log-odds and the markup around
a block become the capacities between the block and the two terminals
"content" and "boilerplate"; neighbouring blocks, and consecutive blocks of one
container, are tied by smoothness edges. The minimum cut separates content
from boilerplate, so a short paragraph inside an article stays with it, and a
menu inside an article doesn't.

Markup is a hint, not a verdict. An <article> counts by its share of the page's
text, as teasers are articles too, and an element named like a sidebar or a form
isn't boilerplate if it wraps the main article or most of the page.

The classifier is a logistic regression on the shape of a block's text, fitted
on a bounded sample of pages whose own markup says what is what.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import as_texts, slices

TRAINING_PAGES = 300
ADJACENT, SAME_CONTAINER = 1.5, 2.5
# Capacities that markup adds: inside an article, outside of it, inside boilerplate.
# Comments read like articles, so only the last outweighs classifier and edges of a block.
INSIDE, OUTSIDE, BOILERPLATE = 4.0, 6.0, 12.0
# What a block's shape says before any page was seen: constant, log of words,
# share of link text, stops per word, heading, distance from the page's middle.
PRIOR = np.array([-1.5, 0.9, -4.0, 1.0, 0.5, -0.3])
PRIOR_STRENGTH = 5.0

# Elements whose text is never shown or never part of an article.
_UNSEEN = "script|style|noscript|template|title|textarea|svg|iframe|object|select"
_BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog", "button", "fieldset"}
_ARTICLE_TAGS = {"article", "main"}
# Words of class, id and role that name menus, notices, adverts and comments.
_BOILERPLATE_WORDS = set(
    "ad ads adbox advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice popup promo related reply replies respond search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({_UNSEEN})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']+|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*(?:>|$)|<[a-zA-Z][^>]*$",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    text: str
    container: int  # number of the element that holds it
    linked: int  # characters inside links
    heading: bool
    evidence: int  # 1: inside an article, -1: inside boilerplate, 0: markup doesn't say


def _hint(tag: str, attributes: str) -> int:
    if tag in _BOILERPLATE_TAGS:
        return -1
    words = {w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z0-9]+", next(filter(None, m.groups()), "").lower())} if attributes else ()
    if not _BOILERPLATE_WORDS.isdisjoint(words) and tag not in ("body", "html"):
        return -1
    return int(tag in _ARTICLE_TAGS)


def _judge(found: list[Block], parents: list[int], hints: list[int]) -> None:
    """Set the evidence of all blocks from the hints of the elements around them."""
    size = [0] * len(parents)
    for b in found:
        size[b.container] += len(b.text)
    seen = [(False, False)]  # whether boilerplate and articles are around an element
    for e in range(1, len(parents)):
        seen.append(tuple(a or b for a, b in zip(seen[parents[e]], (hints[e] < 0, hints[e] > 0), strict=True)))
    plain = sum(len(b.text) for b in found if not any(seen[b.container]))
    for e in range(len(parents) - 1, 0, -1):
        size[parents[e]] += size[e]
    wraps = {e for e in range(len(parents)) if 2 * size[e] > size[0]}
    article = max((e for e in range(len(parents)) if hints[e] > 0), key=lambda e: (size[e], -e), default=0)
    if size[article] >= plain:
        while article:
            wraps.add(article)
            article = parents[article]
    evidence = [0] * len(parents)
    for e in range(1, len(parents)):
        above = evidence[parents[e]]
        hint = 0 if hints[e] < 0 and e in wraps else hints[e]
        evidence[e] = -1 if above < 0 or hint < 0 else hint or above
    for b in found:
        b.evidence = evidence[b.container]


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order. Tolerates unclosed and truncated markup;
    character references are decoded and white space is one space."""
    found: list[Block] = []
    stack: list[tuple[str, int]] = [("", 0)]  # tag and number of the open elements
    parents, hints = [0], [0]
    pieces: list[str] = []
    linked, in_link, heading, at = 0, False, False, 0

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                found.append(Block(text, stack[-1][1], min(linked, len(text)), heading, 0))
            pieces.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            pieces.append(html.unescape(raw) if "&" in raw else raw)
            linked += len(raw) if in_link else 0

    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, ending = m[3].lower(), bool(m[2])
        if tag == "br":
            pieces.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                in_link = not ending
        else:
            close()
            heading = not ending and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
            if tag == "p" or tag in _VOID or heading or (ending and tag[0] == "h" and tag[1:].isdigit()):
                continue
            if not ending:
                parents.append(stack[-1][1])
                hints.append(_hint(tag, m[4]))
                stack.append((tag, len(hints) - 1))
            elif any(tag == t for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
    add(page[at:])
    close()
    _judge(found, parents, hints)
    return found


def _shape(block: Block, at: int, n: int) -> list[float]:
    words = block.text.count(" ") + 1
    stops = sum(map(block.text.count, ".,;:!?"))
    return [1.0, math.log1p(words), block.linked / len(block.text), min(stops / words, 1.0), float(block.heading), abs(2 * at / max(n - 1, 1) - 1)]


def train(pages: DataFrame, sample: int = TRAINING_PAGES, html_col: str = "html") -> np.ndarray:
    """Weights of a block's shape for "content", from up to ``sample`` pages
    picked by a hash; PRIOR when their markup doesn't name both classes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html", rows=64):
            rows = [[b.evidence, *_shape(b, k, len(found))] for page in as_texts(part.column("html")) if (found := blocks(page)) for k, b in enumerate(found) if b.evidence]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["row"])

    chosen = pages.select(F.col(html_col).alias("html")).where("html is not null").orderBy(F.xxhash64("html"), "html").limit(sample)
    rows = np.array([r.row for r in chosen.mapInArrow(run, "row array<double>").collect()])
    weights = PRIOR.copy()
    if not len(rows) or len(set(rows[:, 0])) < 2:
        return weights
    x, y = rows[:, 1:], (rows[:, 0] > 0).astype(float)
    for _ in range(15):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + PRIOR_STRENGTH * np.eye(6), x.T @ (p - y) + PRIOR_STRENGTH * (weights - PRIOR))
    return weights


def minimum_cut(gain: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels that maximise the gain of the blocks labelled True minus the
    weight of edges between different labels.

    A block whose own gain outweighs all its edges has that label in every
    minimum cut, so it is fixed first and its edges become gain of its
    neighbours; maximum flow decides what remains.
    """
    gain, n = list(gain), len(gain)
    near: list[dict[int, float]] = [{} for _ in gain]
    for a, b, w in edges:
        if a != b:
            near[a][b] = near[a].get(b, 0) + w
            near[b][a] = near[b].get(a, 0) + w
    label: list[bool | None] = [None] * n
    queue = deque(range(n))
    while queue:
        a = queue.popleft()
        if label[a] is None and abs(gain[a]) > sum(near[a].values()):
            label[a] = gain[a] > 0
            for b, w in near[a].items():
                gain[b] += w if label[a] else -w
                del near[b][a]
                queue.append(b)
            near[a] = {}
    left = [a for a in range(n) if label[a] is None]
    if not left:
        return label
    source, sink = n, n + 1
    flow: dict[int, dict[int, float]] = {a: dict(near[a]) for a in left}
    flow |= {source: {a: gain[a] for a in left if gain[a] > 0}, sink: {}}
    for a in left:
        flow[a] |= {sink: max(0.0, -gain[a]), source: 0.0}
        flow[sink][a] = 0.0
    while True:
        came, queue = {source: source}, deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, w in flow[a].items():
                if w > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            break
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        most = min(flow[a][b] for a, b in path)
        for a, b in path:
            flow[a][b] -= most
            flow[b][a] = flow[b].get(a, 0.0) + most
    for a in left:
        label[a] = a in came
    return label


def main_text(page: str, weights: np.ndarray) -> str:
    """The page's content blocks, joined by one space."""
    found = blocks(page)
    if not found:
        return ""
    shape = np.array([_shape(b, k, len(found)) for k, b in enumerate(found)]) @ weights
    inside, beside = (sum(len(b.text) for b in found if b.evidence == kind) for kind in (1, 0))
    # From -1 (articles hold next to nothing, so they are teasers) to 1 (or all that may be content).
    trust = (inside - beside) / max(1, inside + beside)
    gain, edges, last, before = [], [], {}, None
    for k, b in enumerate(found):
        markup = (-OUTSIDE * max(0.0, trust), INSIDE * trust, -BOILERPLATE)[b.evidence]
        gain.append(float(np.clip(shape[k], -6, 4)) + markup)
        if b.evidence < 0:  # an advert doesn't part the paragraphs around it
            continue
        if before is not None:
            edges.append((before, k, ADJACENT))
        if b.container in last:
            edges.append((last[b.container], k, SAME_CONTAINER))
        last[b.container] = before = k
    return " ".join(b.text for b, content in zip(found, minimum_cut(gain, edges), strict=True) if content)


def extract(pages: DataFrame, weights: np.ndarray, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) per row of ``pages``. A NULL page and a page without
    content give an empty text, repeated rows stay repeated, an empty table
    gives an empty result, other columns are ignored."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = [main_text(page, weights) for page in as_texts(part.column("html"))]
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("url"), pa.array(texts, pa.string())], names=["id", "url", "text"])

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, url string, text string").withColumnRenamed("id", id_col).withColumnRenamed("url", url_col)
