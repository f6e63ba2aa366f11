"""Extracting the main text of web pages.

A page is read as blocks of words with the tags around them. Words score
positive and tags negative, by how often words and tags of their kind stand
inside the article on pages that mark theirs with ``article`` or ``main``. The
contiguous region with the highest sum is the main text, found by one scan;
blocks in it that belong to menus, adverts and the like are left out. Names
such as "comments" or "header" only lower the score of what they are given to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.checkpoints import cut_lineage

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>""", re.S)
#: Elements whose content is not text of the page.
HIDDEN = frozenset("script style template noscript textarea select svg iframe object title head".split())
#: Where a hidden element ends that is never closed: at the next tag of a block that it can't hold.
BLOCK_TAG = re.compile(r"""</?(?:address|article|aside|blockquote|body|div|dl|fieldset|figure|footer|form|h[1-6]|header|hr|html|main|nav|ol|p|
pre|section|table|td|th|tr|ul|li)[\s/>]""", re.I | re.X)
#: Elements inside a block of text.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold the page or its main text, whatever they are called.
MAIN_TAGS = frozenset("html body main article".split())
#: Elements, and parts of class names and ids, that hold something else than the main text on most sites.
#: Names such as "has-sidebar" tell what stands beside an element, not what it is.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split())
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?<!has[_-])(?<!with[_-])(?<!no[_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|login|menu|nav\w*|
newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])""",
                         re.I | re.X)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Words that speak for or against a kind before any page is seen.
PRIOR = 20
#: What the name of an aside takes from the score of each word, besides what was learnt about it.
NAME_COST = 1.0


class Block(NamedTuple):
    """A block's text, its kind, the kind of the part of the page it is in, the tags before it, and whether its page marks it as main."""
    text: str
    kind: str
    part: str
    tags: list[str]
    marked: bool


def _part(tag: str, attributes: str, inside: bool) -> str:
    """A name for elements that set a part of the page apart, or an empty string.

    It starts with "-" for asides, with "~" for what is only called like one, and with "+" for others.
    """
    if tag in MAIN_TAGS:
        return ""
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)).lower()
    if tag in ASIDE_TAGS or (tag == "header" and not inside):
        return f"-{tag}.{names}"[:80]
    called = ASIDE_NAMES.search(names)
    if called:
        return f"~{called[1]}"
    return f"+{tag}.{names}"[:80] if names and tag not in INLINE else ""


def _inner_part(outer: str, own: str) -> str:
    """The part that an element's text is in: asides hold all within them, and what is called like one all but asides."""
    if outer.startswith("-") or (outer.startswith("~") and not own.startswith("-")):
        return outer
    return own or outer


def blocks_of(html: str) -> list[Block]:
    """The page's blocks of text in order; tags may be left open or cross."""
    blocks: list[Block] = []
    # Comments can be articles too: one in a part called like an aside has mark 1, and counts if no other has mark 2.
    stack: list[tuple[str, str, int]] = [("", "", 0)]
    marks: list[int] = []
    text: list[str] = []
    tags: list[str] = []
    kind, at = "", 0

    def close() -> None:
        nonlocal tags
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            _, part, marked = stack[-1]
            blocks.append(Block(words, kind, part, tags, False))
            marks.append(0 if part.startswith("-") else marked)
            tags = []

    while at < len(html):
        found = MARKUP.search(html, at)
        text.append(html[at:found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        if not found[2]:
            continue
        tag, ends = found[2].lower(), bool(found[1])
        if tag in HIDDEN and not ends:
            if not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                if end:
                    at = end.end()
                elif tag != "head":
                    following = BLOCK_TAG.search(html, at)
                    at = following.start() if following else len(html)
            continue
        if tag in INLINE:
            text.append(" " if tag == "br" else "")
            tags.append(tag)
            continue
        close()
        tags.append(tag)
        if ends:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if open_at:
                del stack[open_at:]
            kind = stack[-1][0]
        else:
            kind = tag
            if tag not in VOID and tag not in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):
                _, part, marked = stack[-1]
                own = _part(tag, found[3], marked > 0)
                mark = (1 if part.startswith("~") else 2) if tag in ("article", "main") else 0
                stack.append((tag, _inner_part(part, own), marked or mark))
    close()
    top = max(marks, default=0)
    return [b._replace(marked=mark == top > 0) for b, mark in zip(blocks, marks)]


def _size(block: Block) -> int:
    return block.text.count(" ") + 1


def best_region(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous region with the highest sum, the first and longest of several; empty if no sum is positive."""
    best, start, total, region = 0.0, 0, 0.0, (0, 0)
    for i, score in enumerate(scores.tolist()):
        if total < 0:
            start, total = i, 0.0
        total += score
        if total > best or (total == best and best > 0 and start == region[0]):
            best, region = total, (start, i + 1)
    return region


def main_text(html: str, weights: dict[str, float]) -> str:
    """The main text of a page, blocks joined by line breaks."""
    blocks = blocks_of(html)
    words = np.array([weights.get(f"word {b.kind}", 0.5) + weights.get(f"part {b.part}", -4.0 if b.part.startswith("-") else 0.0)
                      - NAME_COST * b.part.startswith("~") for b in blocks])
    tags = np.array([sum(min(-0.01, weights.get(f"tag {t}", -0.1)) for t in b.tags) for b in blocks])
    scores = words * np.array([_size(b) for b in blocks]) + tags
    # What is left out anyway, such as an advert within an article, hardly parts what stands around it.
    out = [b.part.startswith("-") or (b.part.startswith("~") and word <= 0) for b, word in zip(blocks, words.tolist())]
    scores = np.where(out, np.maximum(scores, -1.0), scores)
    start, end = best_region(scores)
    return "\n".join(b.text for b, left_out in zip(blocks[start:end], out[start:end]) if not left_out)


def train_page_weights(pages: DataFrame, max_pages: int = 5000,
                       id_col: str = "page_id", html_col: str = "html") -> dict[str, float]:
    """Learn the weights of words and tags from at most ``max_pages`` pages that mark their article.

    Each kind of words, parts and tags on them gets a weight of its own.
    """
    marked = pages.where(F.col(html_col).rlike(r"(?i)<(article|main)[\s>]")).select(F.col(id_col).alias("id"))
    chosen = cut_lineage(marked.orderBy(F.xxhash64("id"), "id").limit(max_pages).distinct())
    rows = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(F.broadcast(chosen), "id").select("html")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals: dict[tuple[str, bool], int] = {}
            for html in batch.column("html").to_pylist():
                for b in blocks_of(html or ""):
                    for name, n in ((f"word {b.kind}", _size(b)), (f"part {b.part}", _size(b)), *((f"tag {t}", 1) for t in b.tags)):
                        totals[name, b.marked] = totals.get((name, b.marked), 0) + n
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in totals], pa.string()), pa.array([k[1] for k in totals], pa.bool_()),
                                              pa.array(totals.values(), pa.int64())], names=["name", "inside", "n"])

    counts = (rows.mapInArrow(count, "name string, inside boolean, n long").groupBy("name")
              .agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
              .collect())
    weights = {}
    for name, inside, n in counts:
        outside = n - inside + PRIOR * name.startswith(("part -", "part ~")) + 1
        weights[name] = float(np.clip(np.log((inside + 1) / outside), -4, 4))
        if name.startswith("part "):
            weights[name] = min(0.0, weights[name])
    return weights


def extract_main_text(html: Column, weights: dict[str, float]) -> Column:
    """The main text of ``html``: character references decoded, white space inside a block made one space,
    blocks in page order on lines of their own. Null, empty and textless pages give an empty string."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", weights) for page in pages], pa.string())

    return extract(html)
