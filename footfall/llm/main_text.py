"""Extract the main text of web pages.

A page is read into lines, one for each block of text. Lines in menus, headers,
footers, sidebars, notices, adverts, forms and comments go by their element or
its class. Every page is compared with the one of the nearest URL on its host:
the lines of their longest common subsequence are the site's, not the page's, and
go, unless a marked article holds them. So text outside the article, such as a
headline above it, stays where it is the page's own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.exchange import with_rows
from footfall.session import table_path

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
UNSEEN = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "nav", "noscript", "object", "script", "select", "style",
    "svg", "template", "textarea", "title",
}
#: Words in a class, id or role that name page furniture.
FURNITURE = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "login", "menu", "modal", "nav", "navbar", "navigation",
    "newsletter", "notice", "popup", "promo", "promoted", "related", "search", "share", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget",
}


class Page(NamedTuple):
    """The lines of a page, and for each whether a marked article holds it."""

    lines: list[str]
    marked: list[bool]


class Reader(HTMLParser):
    """Collects lines in page order, each with whether an article holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        self.open: list[tuple[str, bool, bool]] = []
        self.counts: Counter = Counter()
        self.unseen = self.articles = 0

    def end_line(self) -> None:
        if self.text and (line := " ".join("".join(self.text).split())):
            self.lines.append((line, self.articles > 0))
        self.text = []

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in INLINE and tag != "br":
            self.end_line()
        if tag in VOID:
            return
        article = tag in ("article", "main")
        hidden = tag in UNSEEN or tag == "header" and not self.articles
        if attributes and tag not in ("html", "body"):
            given = dict(attributes)
            names = set(re.split(r"[^a-z]+", " ".join(given.get(k) or "" for k in ("class", "id", "role")).lower()))
            article |= given.get("role") == "main"
            hidden |= bool(names & FURNITURE) or "header" in names and not self.articles or "hidden" in given
            hidden |= "display:none" in (given.get("style") or "").replace(" ", "")
        article &= not hidden
        self.open.append((tag, hidden, article))
        self.counts[tag] += 1
        self.unseen += hidden
        self.articles += article

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        while self.counts[tag]:
            name, hidden, article = self.open.pop()
            self.counts[name] -= 1
            self.unseen -= hidden
            self.articles -= article
            if name == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.text.append(data)


def read_page(html: str) -> Page:
    reader = Reader()
    reader.feed(html)
    reader.close()
    reader.end_line()
    return Page([line for line, _ in reader.lines], [marked for _, marked in reader.lines])


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both."""
    places = defaultdict(list)
    for j, line in enumerate(b):
        places[line].append(j)
    ends, chains = [], []
    for i, line in enumerate(a):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [link]
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def main_text(page: Page, neighbour: Page | None) -> str:
    """The lines of the page's article and those its neighbour lacks; all lines where neither tells any apart.

    Without a neighbour, an article's lines are the text.
    """
    shared = common_lines(page.lines, neighbour.lines) if neighbour else range(len(page.lines))
    return "\n".join([x for i, x in enumerate(page.lines) if page.marked[i] or i not in shared] or page.lines)


def nearest(place: str, others: list[tuple[str, Page]]) -> Page | None:
    """The page among ``others`` on the same host that shares most of its URL with ``place``."""
    host = place.partition("/")[0]
    same = [(len(commonprefix([place, other])), page) for other, page in others if other.partition("/")[0] == host]
    return max(same, key=lambda x: x[0])[1] if same else None


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's first and last page, with the number of its first row."""
    first = last = None
    for batch in batches:
        if len(batch):
            last = batch.select(["at", "place", "html"]).slice(len(batch) - 1).to_pylist()[0]
            first = first or batch.select(["at", "place", "html"]).slice(0, 1).to_pylist()[0]
    if first:
        page = pa.struct({"place": pa.string(), "html": pa.string()})
        ends = [pa.array([{"place": x["place"], "html": x["html"]}], page) for x in (first, last)]
        yield pa.record_batch([pa.array([first["at"]], pa.int64()), *ends], ["at", "first", "last"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Main texts of a task's pages; its first row brings the pages before and after the task's own."""
    def read(page: dict | None) -> list[tuple[str, Page]]:
        return [(page["place"], read_page(page["html"] or ""))] if page else []

    def texts(rows: pa.Array, around: list[tuple[str, Page]], first: int) -> pa.RecordBatch:
        found = [main_text(page, nearest(place, around[max(0, i - 1) : i] + around[i + 1 : i + 2]))
                 for i, (place, page) in enumerate(around[first : first + len(rows)], first)]
        return pa.record_batch({"row": rows, "main_text": pa.array(found, pa.string())})

    rows, before, pages, after = None, [], [], []
    for batch in batches:
        if not len(batch):
            continue
        new = [(p, read_page(h.as_py() or "")) for p, h in zip(batch["place"].to_pylist(), batch["html"])]
        if rows is None:
            before, after = read(batch["before"][0].as_py()), read(batch["after"][0].as_py())
        else:
            yield texts(rows, before + pages + new[:1], len(before))
            before = pages[-1:]
        rows, pages = batch["row"], new
    if rows is not None:
        yield texts(rows, before + pages + after, len(before))


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Per row of ``pages``: ``row`` (its columns but ``html``) and ``main_text``.

    Blocks are joined by one line end, with white space inside them as single
    spaces. A null page has an empty text. Pages are sorted by host and path
    over all tasks, so a large host takes many; a page compares itself with
    whichever of the pages next to it there shares more of its URL. Tasks pass
    each other the pages at their ends.
    """
    place = F.regexp_extract(F.lower(F.coalesce(F.col(url), F.lit(""))), r"^(?:[a-z]+:)?/*([^/?#]*)([^?#]*)", 0)
    others = [F.col(f"`{c}`") for c in pages.columns if c != html]
    rows = pages.select(F.struct(*others).alias("row"), F.col(html).cast("string").alias("html"), F.regexp_replace(place, "^(?:[a-z]+:)?/*", "").alias("place"))
    dealt = rows.repartitionByRange("place", F.xxhash64("row")).sortWithinPartitions("place").withColumn("at", F.monotonically_increasing_id())
    page = "struct<place: string, html: string>"
    # Two pages a task, so one window over all of them is small.
    tasks = Window.orderBy("at")
    beside = dealt.mapInArrow(_ends, f"at long, first {page}, last {page}").select(
        "at", F.lag("last").over(tasks).alias("before"), F.lead("first").over(tasks).alias("after"))
    return dealt.join(F.broadcast(beside), "at", "left").mapInArrow(_extract, with_rows(rows, "main_text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its main text and how many characters it has."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "row.page_id", "row.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )
