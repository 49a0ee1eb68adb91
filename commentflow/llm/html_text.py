"""Article text of web pages.

A page is read as a flat list of text blocks.  A small decision tree decides
which blocks belong to the article, from each block's word count and share of
linked words, those of the blocks around it, and the part of the page it stands
in.  The tree is learned from the labelled table below.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentflow.session import read_table, ship_package

# Comments and elements whose content is not text, then tags.  A quote opens a
# value only after an equals sign.  What is left open ends with the page, so no
# mark is looked for twice.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|svg|iframe|object|canvas|textarea|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset(("article", "main"))
SIDE_TAGS = frozenset("nav footer aside menu dialog button select fieldset".split())
SIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
    disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification popup promo promotion
    related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Parts whose articles are other people's or other pages'.
FOREIGN_NAMES = frozenset("comment comments disqus replies respond related".split())
# Last parts of a name that say nothing about the content ("comments-area").
NEUTRAL_PARTS = frozenset(
    """area articles author bar block body box button buttons container content form group header icons inner item items left links list
    main outer panel posts right section text title top bottom thread wrap wrapper""".split()
)
# First parts of names that describe the page ("has-sidebar").
STATE_PARTS = frozenset("has with no without is show hide".split())
ARTICLE_NAMES = frozenset("article articlebody content entry main post story".split())

FOREIGN, SIDE, PLAIN, ARTICLE = -2, -1, 0, 1
# Words from which on a block's length says nothing more.
LONG = 4

# Blocks of example pages in page order; a page per line, a block as
# place/words/linked words, with + for article text.  Places: s side parts,
# p undivided page, a article.
LABELLED_PAGES = """
s/1/1 s/1/1 s/2/2 s/1/1 s/12/0 +a/9/0 +a/80/0 +a/45/2 +a/3/0 +a/60/0 s/9/0
s/2/2 s/2/2 +a/6/0 +a/1/0 +a/2/0 +a/25/1 +a/120/6 s/30/0 s/25/3 s/8/2
s/14/0 s/1/1 +a/10/0 +a/55/0 +a/70/3 +a/40/0 a/4/4 a/5/5 a/6/6 s/40/0 s/35/0
+a/4/4 +a/60/0 +a/5/5 +a/45/2 +a/3/3 +a/2/0 +a/1/1
+a/50/0 +a/1/1 +a/6/0
+a/1/0 +a/1/1 +a/90/0 +a/2/2 +a/1/0 +a/12/12 +a/2/0
+a/2/0 +a/1/1 +a/3/0 +a/1/1 +a/2/0 +a/1/1
+a/3/3 +a/50/0
+a/1/1 +a/40/0 +a/2/2
+a/2/2 +a/9/0
a/1/1 a/2/2 +a/9/0 +a/40/0 a/7/7 a/9/8
a/4/4 a/6/6 a/5/5 +a/1/0 +a/30/0 a/3/3 a/10/9 +a/2/0
p/1/1 p/1/1 p/2/2 p/1/1 +p/8/0 +p/60/1 +p/75/4 +p/12/0 +p/50/0 p/2/2 p/3/3 p/6/1
p/3/3 p/2/2 p/4/4 +p/40/0 +p/9/0 +p/90/2 p/5/5 p/4/4 p/7/0
p/4/0 p/1/1 p/1/1 p/1/1 +p/30/0 +p/22/1 +p/35/0 p/2/2 p/2/2 p/5/1
p/2/0 p/1/1 p/2/2 +p/3/0 +p/60/0 +p/3/0 +p/1/0 +p/50/0 +p/5/0
p/3/3 p/2/2 +p/7/0 +p/4/0 +p/2/0 +p/80/4 +p/6/6 +p/2/0 +p/12/3 +p/4/0 +p/3/0
+p/35/0 +p/4/0 +p/28/0 +p/60/5
+p/12/0 +p/1/1 +p/11/0 +p/2/2 +p/1/0 +p/20/0
+p/1/0 +p/2/0 +p/5/5 +p/50/8 +p/1/0 +p/1/1 +p/40/10
p/2/2 p/3/3 p/2/2 p/1/1
p/3/3
p/1/1
p/1/1 p/3/3 +p/1/0 +p/15/4
+p/3/0 +p/1/0 +p/30/0 +p/1/0
+p/9/0 +p/1/0 +p/8/0 +p/2/0 +p/1/0 +p/1/0
+p/1/0 +p/1/0
"""


def _subject(name: str) -> str:
    """What a class name or id is about: "comments" for "post-comments-area"."""
    parts = re.findall("[a-z]+", name)
    while len(parts) > 1 and parts[-1] in NEUTRAL_PARTS:
        parts.pop()
    return parts[-1] if parts and parts[0] not in STATE_PARTS else ""


def _place(tag: str, attributes: str, outer: int) -> int:
    """Part of the page that an element opens, given the part around it.

    An article element inside a side part is article text again, unless the
    part holds comments or related pages.
    """
    names, subjects = set(), set()
    if attributes:
        given = " ".join(_ATTRIBUTE.findall(attributes)).lower()
        names, subjects = set(re.split(r"[^a-z]+", given)), set(map(_subject, re.split(r"[\s\"']+", given)))
    if tag == "main":
        return ARTICLE
    if tag in ("html", "body"):
        return outer
    if outer == FOREIGN or subjects & FOREIGN_NAMES:
        return FOREIGN
    if tag == "article" and not subjects & SIDE_NAMES:
        return ARTICLE
    if tag in SIDE_TAGS or subjects & SIDE_NAMES or outer == SIDE or (tag == "header" and outer != ARTICLE):
        return SIDE
    return ARTICLE if tag in ARTICLE_TAGS or names & ARTICLE_NAMES else outer


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Blocks of a page as (text, words, linked words, place).

    Character references are decoded and white space within a block becomes
    one space.  A line break counts as white space, other inline markup as
    nothing.  Markup left open at the end of a page ends there.  A form is a
    side part unless it holds an article or most of the page's words.
    """
    blocks, parts, at, link, linked = [], [], 0, False, 0
    stack, open_tags, place = [], Counter(), PLAIN
    forms, opened, around = [], None, set()

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(parts)).split()
        if words:
            blocks.append((" ".join(words), len(words), min(linked, len(words)), max(place, SIDE)))
            forms.append(opened)
        parts.clear()
        linked = 0

    for mark in _MARKUP.finditer(page):
        text = page[at : mark.start()]
        at = mark.end()
        if text:
            parts.append(text)
            linked += len(text.split()) if link else 0
        tag = (mark[3] or "").lower()
        if tag == "a":
            link = not mark[2]
        if tag == "br":
            parts.append(" ")
        elif tag and tag not in INLINE:
            close()
            link = False
            if mark[2]:
                if tag == "form":
                    opened = None
                name = "" if open_tags[tag] else tag
                while name != tag:
                    name, place = stack.pop()
                    open_tags[name] -= 1
            elif tag not in VOID and tag not in ("p", "li", "tr", "td", "th", "dt", "dd", "option") or "=" in mark[4] and tag not in VOID:
                stack.append((tag, place))
                open_tags[tag] += 1
                place = _place(tag, mark[4], place)
                if tag == "form" and opened is None:
                    opened = mark.start()
                elif tag in ARTICLE_TAGS and place == ARTICLE:
                    around.add(opened)
    parts.append(page[at:])
    close()
    inside = Counter()
    for form, block in zip(forms, blocks):
        inside[form] += block[1]
    side = {form for form, words in inside.items() if form is not None and form not in around and 2 * words <= inside.total()}
    return [(*block[:3], SIDE) if form in side else block for form, block in zip(forms, blocks)]


def block_features(blocks: list[tuple[int, int, int]]) -> np.ndarray:
    """Words and linked share of each block and of those before and after it,
    and its place.

    Lengths above ``LONG`` count as that, and a share as all or nothing: a rule
    about a menu entry of three words must not depend on whether a paragraph
    beside it has 40 words or 60.
    """
    words = np.array([0, *[block[0] for block in blocks], 0])
    share = 2 * np.array([0, *[block[1] for block in blocks], 0]) > words
    place = np.array([block[2] for block in blocks])
    words = np.minimum(words, LONG)
    return np.column_stack([words[1:-1], share[1:-1], place, words[:-2], share[:-2], words[2:], share[2:]]).astype(float)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | bool:
    """Decision tree by Gini impurity: (feature, cut, low side, high side), or
    the answer.  Cuts lie halfway between two values."""
    if depth == 0 or y.all() or not y.any():
        return bool(y.mean() > 0.5)
    best = (np.inf, 0, 0.0)
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= cut
            impurity = sum(len(side) * side.mean() * (1 - side.mean()) for side in (y[low], y[~low]))
            best = min(best, (impurity, feature, float(cut)))
    if best[0] == np.inf:
        return bool(y.mean() > 0.5)
    _, feature, cut = best
    low = x[:, feature] <= cut
    return feature, cut, grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@cache
def article_tree() -> tuple | bool:
    """The tree learned from ``LABELLED_PAGES``."""
    x, y = [], []
    for line in LABELLED_PAGES.strip().splitlines():
        line = " ".join(block for block in line.split() if block[0] != "s")
        blocks = [block.lstrip("+").split("/") for block in line.split()]
        x.append(block_features([(int(n), int(k), {"s": SIDE, "p": PLAIN, "a": ARTICLE}[p]) for p, n, k in blocks]))
        y += [block.startswith("+") for block in line.split()]
    return grow(np.concatenate(x), np.array(y))


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by one space."""
    # A block's neighbours are those in its own part of the page.
    blocks = [block for block in text_blocks(page or "") if block[3] != SIDE]
    parts = [block_features([block[1:] for block in part]) for _, part in groupby(blocks, key=lambda block: block[3])]
    kept = []
    for block, features in zip(blocks, np.concatenate(parts).tolist() if parts else []):
        node = article_tree()
        while not isinstance(node, bool):
            node = node[2] if features[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block[0])
    return " ".join(kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article in ``html``, to every row.  It is empty for a
    null page or one without an article; an old ``text`` column is replaced."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page) for page in pages.to_pylist()], pa.string())

    return pages.withColumn("text", extract.asNondeterministic()("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page: page_id, url, text and n_chars."""
    ship_package(spark)
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
