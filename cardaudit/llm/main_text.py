"""Main text of web pages by line-block distribution.

Markup is stripped so that every block element leaves one line of text; menus, forms, adverts,
comments and other page furniture leave none. Each line counts as running text or not: prose does,
lists of links and stray labels don't. Over a sliding window of lines, the article surges where running
text takes most of the window and dives where it no longer does. The stretch with most running text wins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cardaudit.llm.words import slices

_WINDOW = 3  # lines
_LONG = 80  # characters of a line that is prose in any element

# Every alternative runs to the end of an unclosed tag or comment, so that a page is read once.
_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*+)"
    r"(?P<rest>(?:=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+|[^=>]++)*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_RAW = frozenset("script style textarea title iframe".split())
_FURNITURE = frozenset(
    "head nav footer aside form button select dialog menu noscript template svg math object".split()
)
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_PROSE = frozenset("p li dd dt td th blockquote pre figcaption h1 h2 h3 h4 h5 h6".split())
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}

_SENTENCE = re.compile(r"\s.*[.!?…。！？][\"'»”’)]*\Z", re.DOTALL)
_RIGHTS = re.compile(r"©|\(c\) ?\d|copyright\W+(?:\(c\)|©|\d{4})|all rights reserved", re.IGNORECASE)

_NAMED = re.compile(r"(?<![^\s\"'])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s\"'>]++))", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
# Words of a class, id or role that name furniture, and those that may stand beside them.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary contentinfo cookie cookies consent disqus footer menu modal nav navigation navbar newsletter "
    "notice popup promo related share sharing sidebar signup social sponsor sponsored sponsors subscribe widget".split()
)
_BESIDE = frozenset(
    "area article articles bar block bottom box button buttons container content div form google header icons inner "
    "item items left links list main media page post posts primary reader right secondary section site slot stories "
    "text thread top unit user wrap wrapper".split()
)


class Line(NamedTuple):
    """The text of one block, and whether it counts as running text; empty between articles."""

    text: str
    running: bool


@lru_cache(maxsize=10_000)
def _marks_furniture(name: str) -> bool:
    parts = [part.lower() for part in _PARTS.findall(name)]
    return any(part in _MARKS for part in parts) and all(part in _MARKS or part in _BESIDE for part in parts)


def _is_furniture(name: str, rest: str, in_article: bool) -> bool:
    if name in _FURNITURE or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "main") or "=" not in rest:
        return False
    return any(_marks_furniture(word) for found in _NAMED.findall(rest) for word in "".join(found).split())


def lines(html: str) -> list[Line]:
    """One line for each block outside page furniture, and empty ones around each article."""
    out: list[Line] = []
    text: list[str] = []
    stack: list[str] = []  # open blocks, and everything that is open inside furniture
    opened: Counter[str] = Counter()
    link, furniture = 0, 0  # how deep the open link and the outermost furniture began; 0 outside of them
    linked, done = 0, 0

    def end_line(gap: bool = False) -> None:
        nonlocal linked
        line = " ".join("".join(text).split())
        if line:
            plain = 2 * linked <= len(line) and not _RIGHTS.match(line)
            prose = not _PROSE.isdisjoint(stack[-1:]) or len(line) >= _LONG or _SENTENCE.search(line)
            out.append(Line(line, bool(opened["article"] or (plain and prose))))
        if gap:
            out.extend([Line("", False)] * _WINDOW)
        text.clear()
        linked = 0

    def close(names: tuple[str, ...]) -> None:
        nonlocal link, furniture
        while stack:
            name = stack.pop()
            opened[name] -= 1
            if name in names:
                break
        link = link if len(stack) >= link - 1 else 0
        furniture = furniture if len(stack) >= furniture else 0

    def add(part: str) -> None:
        nonlocal linked
        if part and not furniture:
            part = unescape(part)
            text.append(part)
            linked += len(part) if link else 0

    for tag in _TAG.finditer(html):
        if tag.start() < done:
            continue
        add(html[done : tag.start()])
        done = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        block = name not in _INLINE
        if tag["close"]:
            if block and not furniture:
                end_line(gap=name in ("article", "main") and opened["article"] + opened["main"] == 1)
            if name == "a":
                link = 0
            if opened[name]:
                close((name,))
            continue
        if name in _RAW:
            done = _raw_end(html, name, done)
            continue
        if name == "br":
            add(" ")
            continue
        if block:
            if not furniture:
                end_line()
            if opened["p"]:
                close(("p",))
            if stack and stack[-1] in _ENDS.get(name, ()):
                close((stack[-1],))
        if name in _VOID or (name in ("svg", "math") and tag["rest"].endswith("/")):
            continue
        unwanted = not furniture and _is_furniture(name, tag["rest"], opened["article"] > 0)
        if name in ("article", "main") and not furniture and not unwanted and not opened["article"] + opened["main"]:
            end_line(gap=True)
        if block or furniture or unwanted:
            stack.append(name)
            opened[name] += 1
        if unwanted:
            furniture = len(stack)
        elif name == "a" and "href" in tag["rest"].lower():
            link = len(stack) + 1
    add(html[done:])
    end_line()
    return out


def _raw_end(html: str, name: str, start: int) -> int:
    """Where an element ends whose content is not markup; the end of the page if it stays open."""
    end = re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE).search(html, start)
    return end.end() if end else len(html)


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty for a page without text.

    A page without any running text gives all its text outside furniture.
    """
    rows = lines(html or "")
    running = np.array([row.running for row in rows], bool)
    if not running.any():
        return " ".join(row.text for row in rows if row.text)
    lengths = np.array([len(row.text) for row in rows])
    mass = lengths * running
    over = lambda values: np.convolve(values, np.ones(_WINDOW, np.int64))[_WINDOW - 1 :]
    dense = np.concatenate([[False], 2 * over(mass) > over(lengths), [False]])
    surges = np.flatnonzero(dense[1:] & ~dense[:-1])
    dives = np.minimum(np.flatnonzero(~dense[1:] & dense[:-1]) + _WINDOW - 1, len(rows))
    total = np.concatenate([[0], np.cumsum(mass)])
    best = int(np.argmax(total[dives] - total[surges]))
    inside = surges[best] + np.flatnonzero(running[surges[best] : dives[best]])
    return " ".join(row.text for row in rows[inside[0] : inside[-1] + 1] if row.text)


def page_texts(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Replace each page's markup by its main text, in a column named ``to``.

    An existing column of that name is replaced; all others stay. Null and empty pages give an empty text.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, to)]
    rows = pages.select(*kept, F.col(f"`{html_col}`").cast("string").alias(to))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = batch.column(len(batch.columns) - 1)
            for first, last in slices(html):
                part = batch.slice(first, last - first)
                texts = [main_text(page) for page in html.slice(first, last - first).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string())], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)
