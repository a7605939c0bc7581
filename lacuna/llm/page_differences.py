"""Main text of web pages by comparing each page with its nearest neighbours on the same host.

Pages of a host are ordered by URL path. A page's text lines are aligned with
those of the pages before and after it by longest common subsequence; shared
lines are the site's frame, not the article. Where two pages share most lines,
further pages tell a large frame from a copy. Markup then settles what a pair of
pages cannot: an article element keeps its own lines even if a neighbour quotes
them, and frames that differ from page to page are known by their elements.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.positions import with_positions
from lacuna.session import work_dir, write_stage

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|select|textarea|title|head)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*)>"
    r"|<[!?/a-zA-Z][^<>]*>",
    re.S | re.I,
)
#: Elements that hold a page's frame, and the class, id or role words that mark one.
FRAMES = frozenset("nav header footer aside form menu dialog button".split())
FRAME_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice notices comment comments "
    "sidebar menu nav navbar navigation breadcrumb breadcrumbs footer share social related newsletter subscribe popup modal".split()
)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
BLOCKS = frozenset(
    "p div section article main h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody blockquote pre figure figcaption "
    "address hr body html details summary fieldset".split()
) | FRAMES
#: Pages up to this far away are compared, in runs of this many pages.
REACH, RUN = 2, 256
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def page_lines(page: str | None) -> list[tuple[str, bool, bool]]:
    """Text lines of a page in order as (text, in a frame element, in an article element)."""
    lines: list[tuple[str, bool, bool]] = []
    parts: list[str] = []
    frame, depth, article, at = "", 0, 0, 0
    page = page or ""

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append((text, bool(frame), article > 0))
        parts.clear()

    for tag in MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            parts.append(" ")
        if name not in BLOCKS and not (tag[4] and not tag[2] and name not in VOID and _is_frame(name, tag[4])):
            if frame != name or not name:
                continue
        end_line()
        if name in VOID:
            continue
        if frame:
            if name == frame:
                depth += -1 if tag[2] else 1
                if depth <= 0 or (name in ("p", "li") and not tag[2]):
                    frame = ""
            if frame or tag[2]:
                continue
        if name in ("article", "main") and not _is_frame(name, tag[4]):
            article = max(0, article + (-1 if tag[2] else 1))
        elif not tag[2] and (_is_frame(name, tag[4]) or name in FRAMES and not (name == "header" and article)):
            frame, depth = name, 1
    parts.append(page[at:])
    end_line()
    return lines


def _is_frame(name: str, attributes: str | None) -> bool:
    return bool(attributes) and any(w in FRAME_WORDS for m in MARKS.findall(attributes) for w in re.split(r"[^a-z]+", m.lower()))


def shared_lines(own: list[int], other: list[int]) -> set[int]:
    """Positions in ``own`` of a longest common subsequence with ``other``."""
    both = set(own) & set(other)
    a, b = [i for i, x in enumerate(own) if x in both], [x for x in other if x in both]
    found, start = set(), 0
    while start < min(len(a), len(b)) and own[a[start]] == b[start]:
        found.add(a[start])
        start += 1
    a, b = a[start:], b[start:]
    while a and b and own[a[-1]] == b[-1]:
        found.add(a.pop())
        b.pop()
    if not a or not b:
        return found
    target = np.array(b)
    best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i, x in enumerate(a, 1):
        # each row: the better of skipping this line and of matching it, carried rightwards
        best[i, 1:] = np.maximum.accumulate(np.maximum(best[i - 1, 1:], np.where(target == own[x], best[i - 1, :-1] + 1, 0)))
    i, j = len(a), len(b)
    while i and j:
        if own[a[i - 1]] == b[j - 1]:
            found.add(a[i - 1])
            i, j = i - 1, j - 1
        elif best[i - 1, j] >= best[i, j - 1]:
            i -= 1
        else:
            j -= 1
    return found


def main_text(lines: list[tuple[str, bool, bool]], shared: set[int]) -> str:
    """The lines that no neighbour shares, and those that an article element holds."""
    body = [(text, article) for text, frame, article in lines if not frame]
    # a page without a line of its own is a copy, and keeps its text
    own = [text for i, (text, article) in enumerate(body) if article or i not in shared] or [text for text, _ in body]
    return "\n\n".join(own)


def frame_lines(size: int, near: list[tuple[int, list[int]]]) -> set[int]:
    """Lines of the site's frame among a page's ``size`` lines; near: (distance, shared lines) of the pages around it.

    A page that shares more than half of the lines may be the same article
    again, so only what all pages around share counts as frame there.
    """
    times = Counter(i for _, shared in near for i in shared)
    found: set[int] = set()
    for distance, shared in near:
        if abs(distance) == 1:
            found.update(i for i in shared if 2 * len(shared) <= size or 1 < len(near) == times[i])
    return found


def _shared_with_neighbours(pages: DataFrame) -> DataFrame:
    """(page_hash, shared): which lines outside frame elements belong to the host's frame."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, url, page in batch.itertuples(index=False):
                try:
                    place = urlsplit(url or "")
                    host, path = (place.hostname or "").removeprefix("www."), place.path.rstrip("/")
                except ValueError:
                    host, path = "", url
                body = [t.encode("utf-8", "surrogatepass") for t, frame, _ in page_lines(page) if not frame]
                rows.append((key, host, path, [xxhash.xxh64_intdigest(t) >> 1 for t in body]))
            yield pd.DataFrame(rows, columns=["page_hash", "host", "path", "lines"])

    lines = pages.mapInPandas(digest, "page_hash long, host string, path string, lines array<long>").where("host != ''")
    lines = lines.groupBy("page_hash").agg(*(F.first(c).alias(c) for c in ("host", "path", "lines")))
    placed = with_positions(lines.orderBy("host", "path", "page_hash"))
    # runs of pages in order; those at an end also stand in the run beside it, where they are only looked at
    run = F.floor(F.col("position") / RUN)
    ends = F.array_distinct(F.array(*(F.floor((F.col("position") + d) / RUN) for d in (-REACH, 0, REACH))))
    order = Window.partitionBy("run").orderBy("position")
    page = F.struct("host", "lines")
    around = F.array(*(F.struct(F.lit(d).alias("distance"), F.lead(page, d).over(order).alias("page")) for d in range(-REACH, REACH + 1) if d))
    near = F.transform(F.filter(around, lambda n: n["page"]["host"] == F.col("host")), lambda n: F.struct(n["distance"].alias("distance"), n["page"]["lines"].alias("lines")))
    beside = placed.withColumn("run", F.explode(ends)).select("page_hash", "lines", near.alias("near"), (F.col("run") == run).alias("own")).where("own")

    def choose(lines: pd.Series, near: pd.Series) -> pd.Series:
        return pd.Series([
            sorted(frame_lines(len(own), [(n["distance"], sorted(shared_lines(list(own), list(n["lines"])))) for n in others])) for own, others in zip(lines, near)
        ])

    frames = beside.select("page_hash", F.pandas_udf(choose, "array<int>")("lines", "near").alias("shared"))
    return write_stage(frames, f"{work_dir(pages.sparkSession, 'page-lines')}/shared")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; blocks are joined by an empty line.

    NULL and empty pages give an empty text. Pages without a readable host have
    no neighbours and rely on markup alone. Repeated rows are one page when
    neighbours are chosen, and each keeps its own row.
    """
    keyed = pages.select("page_id", "url", "html", F.xxhash64("url", "html").alias("page_hash"))
    shared = _shared_with_neighbours(keyed.select("page_hash", "url", "html"))

    def extract(page: pd.Series, shared: pd.Series) -> pd.Series:
        return pd.Series([main_text(page_lines(p), set() if s is None else set(s)) for p, s in zip(page, shared)])

    return keyed.join(shared, "page_hash", "left").select("page_id", "url", F.pandas_udf(extract, "string")("html", "shared").alias("text"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page with its length."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
