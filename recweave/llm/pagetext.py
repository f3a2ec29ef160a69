"""The main text of web pages by page differencing: what a page has in common with its neighbour is the site's template.

Every page is compared with the different page of the same host whose URL path is nearest. Text lines that both pages
have in the same order (a longest common subsequence) are template and are deleted. Markup helps where it can: menus,
headers, adverts and the like never count as text, and a page that marks its article (``<article>`` or ``<main>``) is
only compared with other such pages, within the article. There, paragraphs, headings, lists and tables are kept even if
another article repeats them; only text outside of them, such as "share this" in a bare ``<div>``, can be template.
"""

from __future__ import annotations

import hashlib
import html
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.operators.ordering import ordered_index
from recweave.session import cut_lineage, new_run_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|[^<]+|<",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin a new line of text; all others are part of the line around them.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table tbody tfoot"
    " thead tr ul".split()
)
# Elements that hold the prose of an article.
PROSE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
# Elements that never hold article text.
FURNITURE = frozenset("head nav footer aside form menu dialog button select search".split())
# Words in a class, id or role that name the same things on other elements.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie"
    " cookies consent disclaimer disqus footer form menu masthead nav navbar navigation newsletter notice notices popup"
    " promo promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    names = " ".join("".join(m) for m in NAMED.findall(attributes)).lower() if attributes else ""
    return bool(names) and not FURNITURE_WORDS.isdisjoint(re.split(r"[\s_-]+", names) + re.sub("[_-]", "", names).split())


def text_lines(page: str) -> tuple[list[str], bool]:
    """The page's lines of text in order, and whether they come from a marked article."""
    lines, _, marked = lines_with_prose(page)
    return lines, marked


def lines_with_prose(page: str) -> tuple[list[str], list[bool], bool]:
    """The page's lines of text in order, which of them are prose, and whether they come from a marked article.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are left out.
    An element that is never closed ends where an article begins or at the end of the page.
    """
    lines: dict[str, list[tuple[str, bool]]] = {"article": [], "main": [], "": []}
    depth = {"article": 0, "main": 0}
    line: list[str] = []
    skipping, nested, prose = "", 0, False

    def end_line() -> None:
        text = " ".join("".join(line).split())
        line.clear()
        if text:
            lines["article" if depth["article"] else "main" if depth["main"] else ""].append((text, prose))

    for token in TOKEN.finditer(page):
        tag = token[3]
        if tag is None:
            text = token[0]
            if not skipping and (text[0] != "<" or text == "<"):
                line.append(html.unescape(text) if "&" in text else text)
            continue
        tag, closing = tag.lower(), bool(token[2])
        if skipping:
            opens_article = tag in depth and not closing and not any(depth.values()) and skipping not in depth
            if tag == skipping:
                nested += -1 if closing else 1
            if nested and not (opens_article or (skipping == "head" and tag == "body")):
                continue
            was, skipping, nested = skipping, "", 0
            if tag == was:
                continue
        if tag in BLOCKS:
            end_line()
            prose = tag in PROSE and not closing
        elif tag in ("br", "td", "th"):
            line.append(" ")
            prose = prose or tag != "br"
        if not closing and tag not in VOID and is_furniture(tag, token[4], any(depth.values())):
            end_line()
            skipping, nested = tag, 1
        elif tag in depth:
            depth[tag] = max(0, depth[tag] + (-1 if closing else 1))
    end_line()
    found = next((k for k in ("article", "main") if lines[k]), "")
    return [text for text, _ in lines[found]], [prose for _, prose in lines[found]], bool(found)


def shared_lines(own: Sequence, other: Sequence) -> np.ndarray:
    """Which of ``own`` lie on a longest common subsequence of the two lists.

    Works on the anti-chains of equal lines (Hunt and Szymanski), so lists without much in common cost little.
    """
    places: dict = {}
    for j, text in enumerate(other):
        places.setdefault(text, []).append(j)
    tails: list[int] = []
    heads: list[tuple | None] = []
    for i, text in enumerate(own):
        for j in reversed(places.get(text, ())):
            at = int(np.searchsorted(tails, j))
            before = heads[at - 1] if at else None
            if at == len(tails):
                tails.append(j)
                heads.append((i, before))
            elif j < tails[at]:
                tails[at], heads[at] = j, (i, before)
    out = np.zeros(len(own), dtype=bool)
    node = heads[-1] if heads else None
    while node:
        out[node[0]] = True
        node = node[1]
    return out


def template_lines(own: Sequence, neighbours: Sequence[Sequence | None], prose: Sequence[bool] | None = None) -> np.ndarray:
    """Which lines of ``own`` are shared with the first neighbour that lacks some of them.

    Neighbours are other texts than ``own``. If each of them has all its lines, the page is nothing but template. In a
    marked article, ``prose`` tells which lines are kept in any case; neighbours that share over half of its lines are
    copies of the article and tell nothing about the template.
    """
    gone = np.zeros(len(own), dtype=bool)
    for other in neighbours:
        if other is None or not len(other):
            continue
        shared = shared_lines(own, other)
        if prose is None:
            gone = shared
            if not gone.all():
                break
        elif 2 * shared.sum() <= len(own):
            return shared & ~np.asarray(prose, dtype=bool)
    return gone


def without_template(own: list[str], neighbours: list[list[str] | None]) -> list[str]:
    """``own``, the lines of a page without a marked article, without its template."""
    return [text for text, gone in zip(own, template_lines(own, neighbours), strict=True) if not gone]


def _digest(text: str, size: int) -> bytes:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=size).digest()


def _key(lines: list[str], prose: list[bool], marked: bool) -> str:
    """Equal for pages with the same lines that are judged alike."""
    return _digest("\n".join([f"{marked} {prose if marked else ''}", *lines]), 16).hex()


def _lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        found = [lines_with_prose(page or "") for page in pages["html"]]
        yield pages[["page_id", "url", "host"]].assign(key=[_key(*x) for x in found], lines=[lines for lines, _, _ in found])


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages with text, each line as a number; ``prose`` is null without a marked article."""
    for pages in batches:
        found = [lines_with_prose(page or "") for page in pages["html"]]
        numbers = [np.frombuffer(b"".join(_digest(text, 8) for text in lines), dtype=np.int64) for lines, _, _ in found]
        out = pages[["host", "place"]].assign(key=[_key(*x) for x in found], marked=[m for _, _, m in found], lines=numbers, prose=[p if m else None for _, p, m in found])
        yield out[[len(x) > 0 for x in numbers]]


def _difference(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        gone = []
        for url, own, prose, *around in zip(*(pages[c] for c in ("place", "lines", "prose", "before", "before_lines", "after", "after_lines")), strict=True):
            near = sorted(((u, lines) for u, lines in (around[:2], around[2:]) if u is not None), key=lambda x: -len(os.path.commonprefix([url, x[0]])))
            gone.append(np.flatnonzero(template_lines(own.tolist(), [lines.tolist() for _, lines in near], prose)))
        yield pages[["host", "key"]].assign(gone=gone)[[len(x) > 0 for x in gone]]


def main_text(pages: DataFrame) -> DataFrame:
    """One row for each row of ``pages`` (page_id, url, html): page_id, url, text, n_chars (code points).

    White space within a line becomes one space, lines are joined by a line feed, character references are
    decoded. A null or empty page, or one without article text, gives an empty text. Pages with a null URL are
    neighbours of each other. Repeated rows are kept. Other columns of ``pages`` are ignored.
    """
    url, parts = F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z]+:)?(?://)?([^/?#]*)([^?#]*)"
    host, path = F.lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)
    pages = pages.select("page_id", "url", "html", host.alias("host"), F.concat(host, F.lit(" "), path).alias("place"))
    outlines = pages.mapInPandas(_outlines, "host string, place string, key string, marked boolean, lines array<long>, prose array<boolean>")
    # Copies are compared once, as one page, so that every neighbour has another text. Pages with a marked article stand apart.
    different = outlines.groupBy("host", "key").agg(F.min(F.concat(F.col("marked").cast("string"), F.lit(" "), "place")).alias("place"),
                                                    F.first("marked").alias("marked"), F.first("lines").alias("lines"), F.first("prose").alias("prose"))
    order = cut_lineage(ordered_index(cut_lineage(different), "place", ["key"], "at"))

    def beside(step: int, name: str) -> DataFrame:
        renamed = {"host": f"{name}_host", "marked": f"{name}_marked", "place": name, "lines": f"{name}_lines"}
        return order.select((F.col("at") + step).alias("at"), *[F.col(c).alias(n) for c, n in renamed.items()])

    near = order.join(beside(1, "before"), "at", "left").join(beside(-1, "after"), "at", "left")
    for name in ("before", "after"):
        near = near.withColumn(name, F.when((F.col(f"{name}_host") == F.col("host")) & (F.col(f"{name}_marked") == F.col("marked")), F.col(name)))
    near = near.select("host", "key", "place", "lines", "prose", "before", "before_lines", "after", "after_lines")
    # Written, so that its size is known: where few pages have template lines left, the texts need no shuffle.
    path = new_run_dir(pages.sparkSession, "template-lines")
    near.mapInPandas(_difference, "host string, key string, gone array<int>").write.parquet(path)
    template = pages.sparkSession.read.schema("host string, key string, gone array<int>").parquet(path)
    texts = pages.mapInPandas(_lines, "page_id long, url string, host string, key string, lines array<string>").join(template, ["host", "key"], "left")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.filter("lines", lambda _, at: ~F.array_contains("gone", at)))
    return texts.select("page_id", "url", F.array_join(kept, "\n").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
