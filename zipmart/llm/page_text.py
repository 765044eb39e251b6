"""Main text of web pages by block statistics in two passes.

A page is cut into blocks of text at its block-level tags.  The first pass
decides the clear ones from their length, the share of stop words and the
share of linked text, and from regions that are marked as navigation, adverts,
comments and the like.  Such a region never holds the page's heading: if it does,
its class name says something else.  In the second, undecided blocks take the label of
their nearest decided neighbours; standing in an article element speaks for them.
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

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his if in is it its not of on or she that the their they "
    "this to was we were which will with you "
    "aber als am auch auf aus bei bis das dass dem den der des die durch ein eine einen einer er es für hat ich im ist "
    "mit nach nicht noch nur oder sich sie sind so über um und uns von vor war wie wir zu zum zur "
    "au aux avec ce ces dans de du elle en est et il ils je la le les leur mais ne nous on ont ou par pas plus pour que "
    "qui sa se ses son sont sur un une vous "
    "al como con del el ella era es esta este fue ha la las lo los más me muy no o para pero por que se sin sobre su sus "
    "también te una y ya".split()
)

#: Words in a class, id or role attribute that mark a region as something other than the article.
_MARKS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies copyright discussion disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promotion promoted related replies reply respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
#: Parts of names that say what a region has or belongs to, not what it is.
_NOT_ITSELF = re.compile(r"(?<![a-z])(?:has|no|with|without|category|tag)[-_][a-z]+|[a-z]+[-_](?:open|closed|enabled|disabled)(?![a-z])")
_ASIDE = frozenset("aside button dialog dir fieldset footer form menu nav select".split())
_ARTICLE = frozenset(["article", "main"])
#: Elements whose text is left out without cutting the block around them.
_SKIPPED = frozenset("button math noscript object select svg template".split())
_DRAWN = frozenset(["math", "svg"])  # may close themselves, and end where a block begins
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "tr ul".split()
)
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|iframe)(?=[\s/>])(?!\s*/>)[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[!?/][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)

LONG_CHARS, STOP_SHARE, LINK_SHARE = 70, 0.2, 0.5


@dataclass
class Block:
    """A run of text between block-level tags; ``good`` is None while undecided.

    ``aside`` tells that a tag sets it apart from the article; ``region`` is the
    number of the innermost open element whose name does, or 0.  ``marked`` sums up
    all elements around the block.
    """

    article: bool
    aside: bool
    region: int
    marked: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether the tag itself, or being hidden, sets an element apart."""
    return tag in _ASIDE or (tag == "header" and not in_article) or bool(attributes and _HIDDEN.search(attributes))


def _is_named_aside(tag: str, attributes: str) -> bool:
    if not attributes or tag in ("html", "head", "body"):
        return False
    names = " ".join(value for _, value in _NAMED.findall(attributes)).lower()
    return not _MARKS.isdisjoint(re.split(r"[^a-z]+", _NOT_ITSELF.sub(" ", names)))


def _ends_skipped(skipped: list[str], tag: str, is_end: bool, parents: Counter[str]) -> bool:
    """Whether a tag ends a skipped element that lacks its own end tag."""
    if tag in ("head", "body"):
        return True
    if is_end:
        return tag not in skipped and tag not in _VOID and (skipped[-1] in _DRAWN or parents[tag] > 0)
    return tag in _BLOCK and _DRAWN.issuperset(skipped[:1]) and "foreignobject" not in skipped and "annotation-xml" not in skipped


def split_blocks(html: str) -> list[Block]:
    """The page's blocks that hold text, in page order; unclosed and stray tags are tolerated."""
    blocks: list[Block] = []
    open_tags: list[tuple[str, tuple]] = []  # tag, and the state in it: in an article, aside, region
    opened: Counter[str] = Counter()
    skipped: list[str] = []  # an element whose text is left out, and those open in it
    state, links, at = (False, False, 0), 0, 0
    outer = [0]  # the region around each region
    block = Block(*state)
    holds: dict[str, int] = {}  # region of the first heading, main element and article

    def finish() -> None:
        nonlocal block
        block.text = " ".join("".join(block.parts).split())
        if block.text:
            blocks.append(block)
        block = Block(*state)

    def add(text: str) -> None:
        if text and not skipped:
            text = unescape(text) if "&" in text else text
            block.parts.append(text)
            block.linked += len(text.strip()) if links else 0

    for token in _TOKEN.finditer(html):
        add(html[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if skipped and _ends_skipped(skipped, tag, bool(token[2]), opened):
            skipped.clear()
        if skipped or (tag in _SKIPPED and not token[2]):
            if token[2]:
                if tag in skipped:
                    del skipped[len(skipped) - 1 - skipped[::-1].index(tag) :]
            elif tag not in _VOID and not (token[4].endswith("/") and (tag in _DRAWN or (skipped and tag not in _BLOCK))):
                skipped.append(tag)
            continue
        if tag == "a":
            links = 0 if token[2] else 1
        elif tag == "br":
            block.parts.append(" ")
        if tag in _VOID and tag != "hr":
            continue
        if token[2]:
            while opened[tag]:
                last = open_tags.pop()[0]
                opened[last] -= 1
                if last == tag:
                    break
            state = open_tags[-1][1] if open_tags else (False, False, 0)
        else:
            is_named = _is_named_aside(tag, token[4])
            if tag in _BLOCK or is_named or _is_aside(tag, token[4], state[0]):
                if tag in ("p", "li", "td", "th", "tr", "dt", "dd") and open_tags and open_tags[-1][0] == tag:
                    opened[open_tags.pop()[0]] -= 1
                    state = open_tags[-1][1] if open_tags else (False, False, 0)
                article, aside, region = state
                article = article or tag in _ARTICLE
                if is_named:
                    outer.append(region)
                    region = len(outer) - 1
                state = article, aside or _is_aside(tag, token[4], article), region
                if tag in ("h1", "main") or (tag == "article" and not is_named):
                    holds.setdefault(tag, region)
                if tag != "hr":
                    open_tags.append((tag, state))
                    opened[tag] += 1
        if tag in _BLOCK or (block.aside, block.region) != state[1:]:
            links = 0 if tag in _BLOCK else links
            finish()
    add(html[at:])
    finish()
    # Without a heading or main element, the first article shows where the text is.
    main = {0}
    for region in [holds[tag] for tag in ("h1", "main") if tag in holds] or [holds.get("article", 0)]:
        while region not in main:
            main.add(region)
            region = outer[region]
    for b in blocks:
        b.marked = b.aside or b.region not in main
    return blocks


def label_blocks(blocks: list[Block]) -> None:
    """Decide for every block whether it belongs to the main text."""
    for b in blocks:
        if b.marked or b.linked > LINK_SHARE * len(b.text):
            b.good = False
        elif len(b.text) >= LONG_CHARS:
            words = b.text.lower().split(" ")
            b.good = True if sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * len(words) else None
    nearest: list[list[tuple[int, bool]]] = [[] for _ in blocks]
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: tuple[int, bool] | None = None
        for k in order:
            if blocks[k].marked:  # says nothing about the text beside it
                continue
            if blocks[k].good is not None:
                last = (k, blocks[k].good)
            elif last:
                nearest[k].append((abs(last[0] - k), last[1]))
    has_article = any(b.article and not b.marked for b in blocks)
    for b, sides in zip(blocks, nearest, strict=True):
        if b.good is not None:
            continue
        if b.article:  # speaks for the block unless both sides speak against it
            b.good = len(sides) < 2 or any(good for _, good in sides)
        elif sides:
            closest = min(distance for distance, _ in sides)
            b.good = any(good for distance, good in sides if distance == closest)
        else:
            b.good = not has_article


def main_text(html: str | None) -> str:
    """The page's main blocks, white space in them collapsed, joined by an empty line."""
    blocks = split_blocks(html or "")
    label_blocks(blocks)
    if not any(b.good for b in blocks):  # the names may have misled
        for b in blocks:
            b.marked, b.good = b.aside, None
        label_blocks(blocks)
    return "\n\n".join(b.text for b in blocks if b.good)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page (``html`` null: empty text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    columns = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    schema = columns.select("page_id", "url", F.col("html").alias("text")).schema
    return columns.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
