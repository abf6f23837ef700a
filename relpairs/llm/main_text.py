"""Main text of web pages, with page templates deduced from all pages of a host.

A page is read as tokens: tags (with class and id) and pieces of text.  How often a
token stands on each page of a host is its occurrence vector, and tokens with equal
vectors form a class.  Classes whose tokens stand once on most pages are the host's
template, without tokens that do not keep to the order of their class, if they are
nested: each lies in the same gaps of every larger class.  What lies between the
template's tokens are slots, which hold what differs from page to page.  The text comes
from the slots; tag and class names only choose among them.
"""

from __future__ import annotations

import html
import re
from array import array
from bisect import bisect
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relpairs.llm.textarrays import CHUNK_BYTES, chunks, map_texts, mix
from relpairs.sources.staging import staged

# A template token stands once on at least this share of a host's pages, and on three at least.
SUPPORT, LEAST_PAGES = 0.5, 3
# Tokens with equal vectors that make a class part of the template.
CLASS_SIZE = 2
# Share of its pages on which a class must be ordered and nested alike, so that a few odd pages do no harm.
STEADY = 0.9
# A page whose text is template but for less than this share is taken for a copy, and its text is kept.
OWN = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|iframe|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>?|([^<]+|<)", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

ARTICLE = {"article", "main"}
# Elements that hold no main text.
APART = {"nav", "header", "footer", "aside", "form", "head", "menu", "dialog", "button"}
# Words of class names, ids and roles that say the same, if the rest of the name is in PLAIN_NAMES.
APART_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
PLAIN_NAMES = {"", "area", "bar", "block", "box", "container", "links", "list", "main", "page", "posts", "section", "site",
               "slot", "top", "unit", "wrapper"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "html", "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
# Text that names what follows: articles of a host may well share it.
HEADINGS = {"caption", "dt", "h1", "h2", "h3", "h4", "h5", "h6", "summary", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that enclose others; the rest (p, li, b ...) is often left open and bounds nothing.
ENCLOSING = {"article", "aside", "body", "details", "dialog", "div", "fieldset", "figure", "footer", "form", "head",
             "header", "html", "main", "menu", "nav", "ol", "section", "table", "td", "ul", "button"}


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Kind (open, close, text), tag name or nothing, and the token."""
    for m in _TOKEN.finditer(page):
        close, name, attributes, text = m.group(2, 3, 4, 5)
        if text is not None:
            yield "text", "", text
        elif name:
            name = name.lower()
            if close:
                yield "close", name, f"</{name}"
            else:
                names = " ".join("".join(x) for x in _NAMED.findall(attributes)) if "=" in attributes else ""
                yield "open", name, f"<{name} {names}"


@lru_cache(maxsize=10_000)
def _set_apart(names: str) -> bool:
    """Whether one of an element's names, as a whole, is that of navigation, adverts and the like."""
    words = [set(re.split(r"[^a-z]+", name)) for name in names.lower().split()]
    return any(w & APART_NAMES and w <= APART_NAMES | PLAIN_NAMES for w in words)


def _key(token: str) -> int:
    return xxhash.xxh3_64_intdigest(token) >> 1


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's article, one a line; see ``_main_text``."""
    return _main_text(_tokens(page), template)


def _main_text(tokens: Iterable[tuple[str, str, str]], template: frozenset[int] = frozenset()) -> str:
    """The text blocks of a page's article, one a line.

    Text of the ``template`` is left out, but for headings in an article, and unless hardly any other is there.  With an article or main element, only what
    stands in one counts.  If all articles stand in elements set
    apart, the longer of their text and the text outside counts.
    """
    open_: list[tuple[str, bool, int]] = []  # name, inside an element set apart, and the article as in ``inside``
    blocks: list[list[str]] = [[], [], []]
    whole: list[list[str]] = [[], [], []]  # with the template's text
    part: list[str] = []
    own: list[str] = []
    apart, inside = False, 0  # 1 in an article within an element set apart, 2 in any other
    heading = False

    def end_block() -> None:
        if part:
            text = " ".join(html.unescape("".join(part)).split())
            own_text = text if len(own) == len(part) else " ".join(html.unescape("".join(own)).split())
            if text:
                whole[inside].append(text)
            if own_text:
                blocks[inside].append(own_text)
            part.clear()
            own.clear()

    def chosen(texts: list[list[str]]) -> str:
        outside, wrapped, article = map("\n".join, texts)
        return article or max(outside, wrapped, key=len)

    for kind, name, token in tokens:
        if kind == "text":
            if not apart:
                part.append(token)
                if not template or heading and inside or _key(" ".join(token.split())) not in template:
                    own.append(token)
            continue
        if name in BLOCKS:
            end_block()
            heading = kind == "open" and name in HEADINGS
        elif name == "br":
            part.append(" ")
            own.append(" ")
        if name not in ENCLOSING and kind == "close" or name in VOID:
            continue
        if kind == "open" and name in ENCLOSING:
            open_.append((name, apart, inside))
            if name in ARTICLE and not inside:
                apart, inside = False, 1 if apart else 2
            elif name in APART and not (name == "header" and inside) or name not in ("html", "body", *ARTICLE) and _set_apart(token.partition(" ")[2]):
                apart = True
        elif kind == "close" and any(x[0] == name for x in open_):
            while True:
                last, apart, inside = open_.pop()
                if last == name:
                    break
    end_block()
    text = chosen(whole)
    if not template:
        return text
    kept = chosen(blocks if not any(whole[2]) else [[], [], blocks[2]])
    return kept if len(kept) >= OWN * len(text) else text


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashed tokens of each page in order, as bytes, and a hash of its main text."""
    for batch in chunks(batches, "html"):
        hashed, contents = [], []
        for page in batch.column("html").to_pylist():
            tokens = list(_tokens(page or ""))
            hashed.append(array("q", [_key(" ".join(t.split())) for _, _, t in tokens if not t.isspace()]).tobytes())
            contents.append(_key(_main_text(tokens)))
        yield pa.record_batch([batch.column("host"), pa.array(hashed, pa.binary()), pa.array(contents, pa.int64())],
                              names=["host", "tokens", "content"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrence vectors and places as sums over pages, so that parts of a host add up."""
    for batch in chunks(batches, "tokens", 8 * CHUNK_BYTES):
        sizes = pc.binary_length(batch.column("tokens")).to_numpy() // 8
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.int64)
        page = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((tokens, page))  # stable, so a token's first place comes first
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(tokens[order]) != 0) | (np.diff(page[order]) != 0)
        heads = np.flatnonzero(new)
        times, first = np.diff(np.append(heads, len(order))), order[heads]
        ids = batch.column("row").to_numpy().astype(np.uint64)
        sums = pd.DataFrame({
            "host": batch.column("host").to_pandas().to_numpy()[page[first]], "token": tokens[first], "pages": 1,
            "times": times, "vector": (mix(mix(ids)[page[first]] + times.astype(np.uint64)) >> np.uint64(31)).view(np.int64),
            "place": first - (np.cumsum(sizes) - sizes)[page[first]]})
        yield pa.RecordBatch.from_pandas(sums.groupby(["host", "token"], as_index=False).sum(), preserve_index=False)


def _in_order(places: list[int]) -> list[int]:
    """Indices of the longest rising sequence of ``places``."""
    if all(a < b for a, b in pairwise(places)):
        return list(range(len(places)))
    ends, last, before = [], [], []
    for i, place in enumerate(places):
        size = bisect(ends, place)
        ends[size:size + 1], last[size:size + 1] = [place], [i]
        before.append(last[size - 1] if size else -1)
    chain = [last[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def _arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On how many pages a token leaves the order of its class (``other`` is null and ``gaps`` its index
    there), and on how many a class lies how in the gaps of each larger one."""
    for batch in chunks(batches, "tokens"):
        counts: Counter = Counter()
        for host, tokens, classes in zip(*(batch.column(c).to_pylist() for c in ("host", "tokens", "classes")),
                                         strict=True):
            places = {token: place for place, token in enumerate(array("q", tokens))}
            larger: list[tuple[int, list[int], list[int]]] = []
            for number, members in enumerate(classes):
                if members[0] not in places:
                    continue
                own = [places[token] for token in members]
                chain = _in_order(own)
                if len(chain) < len(own):
                    for i in set(range(len(own))).difference(chain):
                        counts[host, number, None, i] += 1
                own = [own[i] for i in chain]
                for other, edges, indices in larger:
                    gaps = array("q", [indices[bisect(edges, place)] for place in (own[0], own[-1])]).tobytes()
                    counts[host, number, other, xxhash.xxh3_64_intdigest(gaps) >> 1] += 1
                larger.append((number, own, [-1, *chain]))
        hosts, *numbers = zip(*((*key, n) for key, n in counts.items()), strict=True) if counts else [()] * 5
        yield pa.record_batch([pa.array(hosts, pa.string()), *(pa.array(x, pa.int64()) for x in numbers)],
                              names=["host", "class", "other", "gaps", "n"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: the tokens of its ordered and nested classes that stand once on most pages.

    Takes ``host`` and ``html``.  A template has at most 1 / SUPPORT times the tokens of
    a mean page, however many pages a host has.  Pages with equal main text count once.
    """
    read = pages.select("host", "html").mapInArrow(_read, "host string, tokens binary, content long")
    read = staged(read.withColumn("row", F.monotonically_increasing_id()), "page_tokens")
    distinct = read.groupBy("host", "content").agg(F.min("row").alias("row"))
    read = read.join(distinct.select("row"), "row", "left_semi").select("row", "host", "tokens")
    sums = ("pages", "times", "vector", "place")
    counts = read.mapInArrow(_counted, "host string, token long, " + ", ".join(f"{c} long" for c in sums))
    counts = counts.groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in sums])
    sizes = distinct.groupBy("host").agg(F.count("*").alias("all_pages"))
    often = counts.where((F.col("times") == F.col("pages")) & (F.col("pages") >= LEAST_PAGES)).join(sizes, "host")
    often = often.where(F.col("pages") >= SUPPORT * F.col("all_pages"))
    # Tokens of a class stand on the same pages, so the sums of their places have their order.
    classes = often.groupBy("host", "pages", "vector").agg(
        F.array_sort(F.collect_list(F.struct("place", "token")))["token"].alias("tokens"))
    largest = F.reverse(F.array_sort(F.collect_list(F.struct("pages", F.size("tokens").alias("size"), "vector", "tokens"))))
    classes = classes.where(F.size("tokens") >= CLASS_SIZE).groupBy("host").agg(largest.alias("all"))
    classes = classes.select("host", F.col("all.tokens").alias("classes"), F.col("all.pages").alias("pages"))
    classes = staged(classes, "token_classes")

    gaps = read.join(classes, "host").select("host", "tokens", "classes").mapInArrow(
        _arranged, "host string, class long, other long, gaps long, n long")
    gaps = gaps.groupBy("host", "class", "other", "gaps").agg(F.sum("n").alias("n"))
    moving = gaps.where("other is null").groupBy("host").agg(
        F.collect_list(F.struct("class", "gaps", "n")).alias("moving"))
    gaps = gaps.where("other is not null").groupBy("host", "class", "other").agg(
        F.max("n").alias("alike"), F.sum("n").alias("n"))
    # A class is judged by the larger classes that are valid themselves.
    crossing = gaps.where(F.col("alike") < STEADY * F.col("n")).groupBy("host").agg(
        F.array_sort(F.collect_list(F.struct("class", "other"))).alias("crossing"))
    invalid = F.aggregate("crossing", F.array().cast("array<long>"), lambda found, pair: F.when(
        F.array_contains(found, pair["other"]), found).otherwise(F.array_union(found, F.array(pair["class"]))))

    def kept(members: Column, number: Column) -> Column:
        moved = F.filter("moving", lambda m: (m["class"] == number) & (m["n"] > (1 - STEADY) * F.get("pages", number)))
        moved = F.coalesce(F.transform(moved, lambda m: m["gaps"]), F.array().cast("array<long>"))
        steady = F.filter(members, lambda _, i: ~F.array_contains(moved, i.cast("long")))
        crosses = F.coalesce(F.array_contains("invalid", number.cast("long")), F.lit(False))
        return F.when(crosses | (F.size(steady) < CLASS_SIZE), F.array().cast("array<long>")).otherwise(steady)

    classes = classes.join(moving, "host", "left").join(crossing.select("host", invalid.alias("invalid")), "host", "left")
    return classes.select("host", F.flatten(F.transform("classes", kept)).alias("template"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    ``text`` has the blocks of the article in page order, one a line, with character
    references decoded and white space reduced to single spaces.  Null and empty html
    gives an empty text.  Pages without a url share one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = staged(deduce_templates(pages), "main_text")

    @F.arrow_udf("string")
    def extract(page: pa.Array, template: pa.Array) -> pa.Array:
        known: dict[tuple, frozenset] = {}
        place = iter(template.to_pylist())

        def texts(part: pa.Array) -> pa.Array:
            out = []
            for text in part.to_pylist():
                tokens = tuple(next(place) or ())
                out.append(main_text(text or "", known.setdefault(tokens, frozenset(tokens))))
            return pa.array(out, pa.string())
        return map_texts(pc.fill_null(page, ""), texts)

    found = pages.join(templates, "host", "left").select("page_id", "url", extract("html", "template").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
