"""Main text of web pages as the best-scoring run of a page.

A page is read as a sequence of words and tags. Words score for, tags against
the run that holds them; a linear scan finds the contiguous run of the highest
total. The weights depend on where a word stands and are learned from pages
that mark their own main text with an ``article`` or ``main`` element.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prosaic.sources.tables import read_table

#: Pages, chosen by a hash of their url, that the weights are learned from.
FIT_PAGES = 2000
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never main text, and those that hold no markup.
APART = frozenset("aside button dialog footer form head iframe menu nav noscript object option select svg template canvas audio video".split())
RAW = frozenset("script style textarea title xmp".split())
MAIN = frozenset(("article", "main"))
#: Words in a class, id or role that mark such content in any element.
NOTICES = frozenset("ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments complementary "
                    "consent contentinfo cookie cookies disqus footer gdpr menu modal nav navbar navigation newsletter notice pager "
                    "pagination popup promo promoted recommended related replies reply respond search share sharing sidebar signup social "
                    "sponsor sponsored subscribe subscription toolbar widget".split())
#: A quote opens a value only after an equals sign; elsewhere it is a character like others. A tag cut off by the page's
#: end ends there. No part of a tag is read twice, so the time grows with the page whatever quotes are left open.
_ATTRIBUTES = r"""(?>[^>=]+|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b{_ATTRIBUTES}(?:>|\Z).*?(?:</\1\s*>|\Z)"""
                    rf"""|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|[^<]+|<""", re.S | re.I)
_MARK = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

#: Of words by place, where labelled pages say nothing else.
WEIGHTS = {("word", "plain"): 1.0, ("word", "plain-link"): 0.2, ("word", "stray"): -0.5, ("word", "stray-link"): -0.5,
           ("word", "main"): 3.0, ("word", "main-link"): 1.0, ("word", "apart"): -0.05, ("word", "apart-link"): -0.05}

Token = tuple[str, str, str]  # "word" or "tag", the feature that scores it, the text


def set_apart(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element holds menus, notices, comments or the like."""
    if name in APART or name == "header" and not in_main:
        return True
    if not attributes or name in ("html", "body", "main"):
        return False
    if _HIDDEN.search(attributes):
        return True
    for value in _MARK.findall(attributes):
        for one in value.strip("\"'").lower().split():
            words = re.split(r"[-_:]+", one)
            if words[0] not in ("has", "no", "with", "without") and not NOTICES.isdisjoint(words):
                return True
    return False


def page_tokens(html: str) -> Iterator[Token]:
    """Text and tags in page order. A tag's text is a space if the element is a block.

    Stray and missing end tags are forgiven: an end tag closes the elements
    opened since its start tag, and is ignored when there is none.
    """
    open_, names, apart, main = [], Counter(), 0, 0  # elements as (name, set apart, main)
    for m in _TOKEN.finditer(html):
        text, end, name = m[0], m[2], m[3]
        if name is None:
            if m[1]:
                yield "tag", m[1].lower(), " "
            elif text[0] != "<" or text == "<":
                where = "apart" if apart else "main" if main else "plain"
                yield "word", where + "-link" * any(x[0] == "a" for x in open_[-3:]), unescape(text)
            continue
        name = name.lower()
        if end:
            if names[name]:
                while True:
                    last, was_apart, was_main = open_.pop()
                    names[last] -= 1
                    apart, main = apart - was_apart, main - was_main
                    if last == name:
                        break
        elif name not in VOID and not m[4].endswith("/") and name not in ("p", "li", "td", "th", "tr", "dt", "dd"):
            open_.append((name, set_apart(name, m[4], main > 0), name in MAIN))
            names[name] += 1
            apart, main = apart + open_[-1][1], main + open_[-1][2]
        yield "tag", "apart" if apart else name, "" if name in INLINE else " "


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and tags by feature, inside and outside the marked main text."""
    counts: Counter = Counter()
    for batch in batches:
        for html in batch.column("html"):
            inside = 0
            for kind, feature, text in page_tokens(html.as_py()):
                if kind == "word":
                    inside = feature.startswith("main")
                    counts[kind, feature, inside] += len(text.split())
                elif feature in INLINE | APART | MAIN | RAW or len(feature) < 11:
                    counts[kind, feature, bool(inside)] += 1
    keys = list(counts)
    yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                                      pa.array([k[2] for k in keys], pa.bool_()), pa.array([counts[k] for k in keys], pa.int64())],
                                     names=["kind", "feature", "inside", "n"])


def learn_weights(pages: DataFrame, most: int = FIT_PAGES) -> dict[tuple[str, str], float]:
    """Log-odds of lying in the main text, by feature, from up to ``most`` pages that mark it.

    Words count for a run and tags against it. What stands apart is left out
    of the text anyway, so it may cost a run only little: an advert must not
    split an article. Plain words count as text where a page marks no main
    text, and as the surroundings ("stray") where it does.
    """
    place = F.xxhash64("url", "page_id")
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, 2 * most / max(1, marked.count()))  # so that few pages are sorted, however many there are
    marked = marked.filter(place / F.lit(2.0**64) + 0.5 <= share).orderBy(place).limit(most)
    rows = marked.select("html").repartition(8).mapInArrow(_counted, "kind string, feature string, inside boolean, n long").groupBy(
        "kind", "feature").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()
    weights = dict(WEIGHTS)
    for r in rows:
        odds = log((r.inside + 1) / (r.n - r.inside + 1))
        if r.kind == "tag":
            weights["tag", r.feature] = min(-0.01, odds / 4) if r.feature != "apart" else -0.01
        elif r.feature.startswith("main"):
            weights["word", r.feature] = max(1.0, odds)
        elif r.feature.startswith("plain"):
            weights["word", r.feature.replace("plain", "stray")] = min(-0.5, odds)
    return weights


def main_text(html: str, weights: dict[tuple[str, str], float]) -> str:
    """Text of the run with the highest total, without what stands apart in it; empty if no run scores above 0."""
    tokens = list(page_tokens(html))
    marked = any(kind == "word" and feature.startswith("main") and text.strip() for kind, feature, text in tokens)
    best, total, start, run = 0.0, 0.0, 0, (0, 0)
    for i, (kind, feature, text) in enumerate(tokens):
        if marked and feature.startswith("plain"):
            feature = feature.replace("plain", "stray")
        weight = weights.get((kind, feature), -0.5)
        total += weight * len(text.split()) if kind == "word" else weight
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, (start, i + 1)
    return " ".join("".join(text if kind == "tag" or not feature.startswith("apart") else "" for kind, feature, text in tokens[slice(*run)]).split())


def _extracted(batches: Iterator[pa.RecordBatch], weights: dict) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py() or "", weights) for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                          pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages(page_id, url, html)``.

    Character references are decoded, white space runs become one space, and
    blocks are joined by a space. A null or empty page gives an empty text.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(partial(_extracted, weights=learn_weights(pages)), "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, folder, "pages"))
