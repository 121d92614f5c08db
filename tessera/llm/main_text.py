"""Main text of web pages: the best-scoring run of text blocks.

A page is cut into blocks of text at its block-level tags. Words score positive, links
and tags negative, and one linear scan finds the contiguous run of blocks with the
greatest sum. The weights come from pages whose authors mark the article themselves:
those marks are hidden from the scan, and the weights that find them best are kept.
Elements that say they are something else (menus, adverts, comments) never give text.
"""

from __future__ import annotations

import html as markup
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_udf
from tessera.shipping import ship_to_workers

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements without content, so without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that mark the article.
ARTICLE = frozenset(["article", "main"])
#: Elements, roles and names (in class or id) of what isn't part of an article.
APART_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav object select svg template video".split()
)
APART_ROLES = frozenset("alert banner complementary contentinfo dialog navigation search".split())
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notification pager"
    " pagination popup promo promotion related replies respond share sharing sidebar signup social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: A name such as "has-sidebar" or "no-ads" describes a page, not a sidebar.
_DESCRIBES = re.compile(r"(?:has|no|with|without)[-_]")

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<raw>script|style|title|noscript|textarea|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([a-z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.IGNORECASE)
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

READ, HEADINGS_ONLY, APART = 0, 1, 2


@dataclass
class Block:
    """Text of one block, with the tags since the block before."""

    words: int = 0
    links: int = 0
    tags: int = 0
    edges: int = 0
    marked: bool = False
    pieces: list[str] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


@dataclass(frozen=True)
class Weights:
    """What a link's word, a tag, and the edge of a marked article add; any other word adds 1."""

    link: float = 0.5
    tag: float = -0.25
    edge: float = -20.0


#: Weights tried on pages with a marked article; of equally good ones the first is taken.
CANDIDATES = [Weights(link, tag) for tag in (-0.25, -0.5, -1.0, -2.0, -4.0) for link in (0.5, 0.0, -1.0)]


@lru_cache(maxsize=20_000)
def stands_apart(name: str, rest: str) -> bool:
    """Whether a start tag opens something that isn't part of an article."""
    if name in APART_TAGS:
        return True
    if name in ("html", "body", *ARTICLE) or "=" not in rest and "hidden" not in rest:
        return False
    for key, value in _ATTRIBUTE.findall(rest):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or key == "aria-hidden" and value == "true" or key == "role" and value in APART_ROLES:
            return True
        if key == "style" and _HIDDEN.search(value):
            return True
        if key in ("class", "id"):
            names = (n for n in value.split() if not _DESCRIBES.match(n))
            if any(part in APART_NAMES for n in names for part in re.split(r"[^a-z]+", n)):
                return True
    return False


def blocks_of(page: str) -> list[Block]:
    """Blocks with text, in page order, without what stands apart."""
    found, block = [], Block()
    open_tags: list[tuple[str, int]] = []  # name, and what is read inside
    counts: Counter[str] = Counter()
    state, at = READ, 0

    def close(name: str) -> None:
        while open_tags:
            last, _ = open_tags.pop()
            counts[last] -= 1
            if last == name:
                return

    def next_block() -> None:
        nonlocal block
        if block.words:
            found.append(block)
            block = Block()
        else:
            block.pieces.clear()

    def read(text: str) -> None:
        if "&" in text:
            text = markup.unescape(text)
        if words := len(text.split()):
            block.words += words
            block.marked = any(counts[t] for t in ARTICLE)
            if counts["a"]:
                block.links += words
        block.pieces.append(text)

    for token in _TOKEN.finditer(page):
        if state == READ and token.start() > at:
            read(page[at : token.start()])
        at = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if name in BLOCKS:
            next_block()
        if name == "br" and state == READ:
            block.pieces.append(" ")
        if state == READ:
            block.tags += 1
            block.edges += name in ARTICLE
        if token["end"]:
            if counts[name]:
                close(name)
        elif name not in VOID:
            if counts["p"] and name in BLOCKS:  # a new block ends an open paragraph
                close("p")
            outside = open_tags[-1][1] if open_tags else READ
            if outside == APART or stands_apart(name, token["rest"]):
                inside = APART
            elif name == "header":
                inside = HEADINGS_ONLY if any(counts[t] for t in ARTICLE) else APART
            else:
                inside = READ if name in HEADINGS else outside
            open_tags.append((name, inside))
            counts[name] += 1
        state = open_tags[-1][1] if open_tags else READ
    if state == READ:
        read(page[at:])
    next_block()
    return found


def best_run(blocks: list[Block], weights: Weights) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous run with the greatest sum; the longest of equals.

    The tags before a run's first block don't count, as they lie outside it.
    """
    best, found = 0.0, (0, 0)
    total, start = 0.0, 0
    for i, b in enumerate(blocks):
        between = b.tags * weights.tag + b.edges * weights.edge
        if total + between < 0 or i == 0:
            total, start = 0.0, i
        else:
            total += between
        total += b.words - b.links + b.links * weights.link
        if total > best or total == best and start == found[0]:
            best, found = total, (start, i + 1)
    return found if best > 0 else (0, 0)


def train(pages: DataFrame, html: str) -> Weights:
    """The weights that best find the articles that pages of ``html`` mark themselves.

    Reads every marked page. Quality is the F-measure of words over all of them; without
    marked pages the first candidate is taken.
    """
    ship_to_workers(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, taken, marked = ([0] * len(CANDIDATES) for _ in range(3))
        for batch in batches:
            for page in batch.column(0).to_pylist():
                blocks = blocks_of(page)
                real = sum(b.words for b in blocks if b.marked)
                for i, weights in enumerate(CANDIDATES):
                    start, end = best_run(blocks, Weights(weights.link, weights.tag, edge=0.0))
                    shared[i] += sum(b.words for b in blocks[start:end] if b.marked)
                    taken[i] += sum(b.words for b in blocks[start:end])
                    marked[i] += real
        names = ["candidate", "shared", "taken", "marked"]
        columns = [range(len(CANDIDATES)), shared, taken, marked]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    quality = (
        pages.where(F.col(html).rlike("(?i)<(article|main)[ >]")).select(html)
        .mapInArrow(run, "candidate long, shared long, taken long, marked long")
        .groupBy("candidate").agg(F.try_divide(2 * F.sum("shared"), F.sum("taken") + F.sum("marked")).alias("f"))
        .where("f IS NOT NULL").orderBy(F.desc("f"), "candidate").first()
    )
    return CANDIDATES[quality["candidate"] if quality else 0]


def extract(pages: DataFrame, html: str, weights: Weights, result: str = "main_text") -> DataFrame:
    """Add a string ``result``, the main text of each page's whole ``html``.

    White space inside a block becomes one space, and blocks are joined by a line feed. A
    null or empty page, and one without text of its own, gives ''. Repeated rows each get
    the same text. All input columns stay; one already named ``result`` is replaced.
    """
    def prepare() -> object:
        def text_of(page: str | None) -> dict:
            blocks = blocks_of(page or "")
            start, end = best_run(blocks, weights)
            return {"text": "\n".join(b.text() for b in blocks[start:end])}

        return lambda batch: [text_of(page) for page in batch]

    udf = text_udf(pages.sparkSession, prepare, [("text", pa.string())], "text string")
    return pages.withColumn(result, udf(html).getField("text"))
