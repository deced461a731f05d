"""Main text of web pages, by rules over blocks in two passes.

A page is cut into blocks at block-level tags. The first pass decides blocks by where they stand
(menus, notices and the like are out), by link density, and by length together with the share of
stop words. The second pass gives short or doubtful blocks the label of the nearest decided ones.
Both hold inside an article too, so a list of links there is left out. But a block without any link
is article text unless it is decided otherwise, however near such a list is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it not of on or that the this to was were which with "
    "als auf das dem den der des die ein eine er für ist im mit nicht sich sie sind und von zu "
    "au avec ce dans du elle en est et il la le les ne pas par pour que qui se son sur un une "
    "al como con de del el es los las lo más no para pero por su una y".split()
)

#: Elements that end a block of running text.
BLOCKS = frozenset(
    "address article aside blockquote body br dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section table tbody td tfoot th thead title tr ul".split()
)

#: Elements, and words of a class, id or role, that hold no part of an article.
OUTSIDE = frozenset("head nav footer header aside form menu dialog button select iframe object svg canvas".split())
OUTSIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

#: Words that may stand beside those in a name without changing what it means.
BESIDE = frozenset(
    "area bar block bottom box col column container content form global inner items left link links list main outer page panel "
    "post posts right section signup site slot top unit wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NESTING = (BLOCKS - VOID - {"p", "li", "dt", "dd", "tr", "td", "th"}) | OUTSIDE

LINKED, LONG, STOPPED = 0.5, 12, 0.15


@dataclass
class Block:
    text: str
    linked: float
    article: int
    outside: bool
    heading: bool


def blocks(page: str) -> list[Block]:
    """The blocks of a page that have text, in page order. ``article`` numbers articles from 1."""
    found: list[Block] = []
    parts: list[str] = []
    inside: list[tuple[str, bool, int]] = []
    linked = link = articles = article = 0
    outside = heading = False
    opened: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked / len(text), article, outside, heading))
        parts.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token["text"]:
            parts.append(token["text"])
            linked += len(token["text"]) * bool(link)
            continue
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in BLOCKS or tag in OUTSIDE:
            close()
            heading = tag in HEADINGS and not token["end"]
        if tag == "a":
            link = not token["end"]
        elif tag not in NESTING:
            continue
        elif not token["end"]:
            inside.append((tag, outside, article))
            opened[tag] += 1
            if tag in ("article", "main") and not article:
                articles += 1
                article = articles
            outside = outside or _is_outside(tag, token["more"], article)
        elif opened[tag]:
            while True:
                open_tag, outside, article = inside.pop()
                opened[open_tag] -= 1
                if open_tag == tag:
                    break
    close()
    return found


def _is_outside(tag: str, attributes: str, article: int) -> bool:
    if tag in OUTSIDE and not (tag == "header" and article):
        return True
    if tag in ("article", "main", "body", "html"):
        return False
    names = " ".join(part for found in NAMES.findall(attributes) for part in found).split()
    return any(_names_outside(name, article) for name in names)


def _names_outside(name: str, article: int) -> bool:
    """Does a whole class name stand for something outside of articles, as ``cookie-notice`` or ``site-footer`` do?

    A name with any other word in it, such as ``share-price``, does not. An article has a header of its own.
    """
    words = {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
    telling = words & OUTSIDE_NAMES - ({"header"} if article else set())
    return bool(telling) and words <= OUTSIDE_NAMES | BESIDE


def main_text(page: str | None) -> str:
    """The article of a page; empty for null pages and pages without one."""
    if not isinstance(page, str):
        return ""
    found = blocks(page)
    labels = [_decide(block) for block in found]
    return " ".join(block.text for block, kept in zip(found, _inherit(found, labels)) if kept)


def _decide(block: Block) -> bool | None:
    """Kept, left out, or None where the block alone does not tell."""
    if block.outside:
        return False
    if block.linked > LINKED:
        return None if block.heading else False
    words = block.text.lower().split()
    if len(words) >= LONG and sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= STOPPED * len(words):
        return True
    return None


def _inherit(found: list[Block], labels: list[bool | None]) -> list[bool]:
    """Labels for all blocks: undecided ones take that of the nearest decided block in the same article, or outside of articles.

    Inside an article, menus, notices and the like do not count, and lists of links only count for
    blocks that have links. Where two are equally near and differ, and where there are none, a block
    is kept in an article and left out elsewhere.
    """

    def nearest(order: range) -> list[tuple[int, bool] | None]:
        """For each block, the last decided one before it in ``order`` that counts, and its label."""
        last: dict[tuple[int, bool], tuple[int, bool]] = {}
        result: list[tuple[int, bool] | None] = [None] * len(found)
        for i in order:
            block, label = found[i], labels[i]
            result[i] = last.get((block.article, block.linked > 0))
            if label is not None and not (block.article and block.outside):
                last[block.article, True] = (i, label)
                if label or not block.article:
                    last[block.article, False] = (i, label)
        return result

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    result = []
    for i, (block, label) in enumerate(zip(found, labels)):
        if label is None:
            sides = sorted((abs(i - j), kept) for j, kept in filter(None, (before[i], after[i])))
            tied = len(sides) == 2 and sides[0][0] == sides[1][0] and sides[0][1] != sides[1][1]
            label = bool(block.article) if not sides or tied else sides[0][1]
        result.append(label)
    return result


def extract(page: Column | str) -> Column:
    """Main text of whole pages, as a column."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return texts(page)
