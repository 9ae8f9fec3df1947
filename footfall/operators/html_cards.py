"""Extract capacity cards from stored HTML pages.

A card is an element whose class tokens include ``chakra-card__body``. Its
site name is the full text (descendants included, entities decoded, not
trimmed) of its first ``p`` with class token ``chakra-text``; its badge is the
text of its first ``span`` with class token ``chakra-badge``.

Pages are parsed on the executors with the standard library's
``html.parser`` inside ``mapInArrow``: one pass per page, no shuffle. The
tree is rebuilt with the HTML rules that matter for such pages: void
elements never nest, and a block element closes an open ``p``. Each page
gives either a page-level reject (``truncated``: no ``</html>``;
``not_ready``: no element with class token ``chakra-badge``) or one row per
card, marked ``no_name`` / ``no_badge`` when a field is missing.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CardMarks(NamedTuple):
    """Class token of cards, and tag and class token of the names and badges in them."""

    card_class: str = "chakra-card__body"
    name_tag: str = "p"
    name_class: str = "chakra-text"
    badge_tag: str = "span"
    badge_class: str = "chakra-badge"


# HTML void elements: they have no end tag and never contain anything.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Start tags that close an open <p> element under the HTML parsing rules.
P_CLOSING_TAGS = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section "
    "table ul".split()
)

CARD_SCHEMA = (
    "page_id long, captured_us long, card_pos int, site_name string, badge string, "
    "reason string"
)
CARD_TYPES = {
    "page_id": pa.int64(), "captured_us": pa.int64(), "card_pos": pa.int32(), "site_name": pa.string(), "badge": pa.string(),
    "reason": pa.string(),
}
#: Pages that are parsed before their cards are handed on.
PAGES_TOGETHER = 64


class CardParser(HTMLParser):
    """Collects cards and their first name and badge text in one pass."""

    def __init__(self, marks: CardMarks = CardMarks()) -> None:
        super().__init__(convert_charrefs=True)
        self.marks = marks
        self.stack: list[str] = []
        self.cards: list[dict] = []
        self.open_cards: list[tuple[int, dict]] = []
        self.captures: list[tuple[int, dict, str]] = []
        self.any_badge = False

    @staticmethod
    def _classes(attrs) -> list[str]:
        for key, value in attrs:
            if key == "class" and value:
                return value.split()
        return []

    def _pop_to(self, depth: int) -> None:
        while len(self.stack) > depth:
            self.stack.pop()
            level = len(self.stack)
            self.captures = [c for c in self.captures if c[0] < level]
            self.open_cards = [c for c in self.open_cards if c[0] < level]

    def _open(self, tag: str, classes: list[str], void: bool) -> None:
        marks = self.marks
        if marks.badge_class in classes:
            self.any_badge = True
        depth = len(self.stack)
        for _, card in self.open_cards:
            if tag == marks.name_tag and marks.name_class in classes and card["site_name"] is None:
                card["site_name"] = ""
                if not void:
                    self.captures.append((depth, card, "site_name"))
            if tag == marks.badge_tag and marks.badge_class in classes and card["badge"] is None:
                card["badge"] = ""
                if not void:
                    self.captures.append((depth, card, "badge"))
        if marks.card_class in classes:
            card = {"site_name": None, "badge": None}
            self.cards.append(card)
            if not void:
                self.open_cards.append((depth, card))
        if not void:
            self.stack.append(tag)

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSING_TAGS and "p" in self.stack:
            self._pop_to(len(self.stack) - 1 - self.stack[::-1].index("p"))
        self._open(tag, self._classes(attrs), tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        if tag in P_CLOSING_TAGS and "p" in self.stack:
            self._pop_to(len(self.stack) - 1 - self.stack[::-1].index("p"))
        self._open(tag, self._classes(attrs), True)

    def handle_endtag(self, tag):
        if tag in self.stack:
            self._pop_to(len(self.stack) - 1 - self.stack[::-1].index(tag))

    def handle_data(self, data):
        for _, card, field in self.captures:
            card[field] += data


def parse_page(html: str, marks: CardMarks = CardMarks()) -> tuple[str | None, list[dict]]:
    """Page-level reject reason (or None) and the page's cards in document order."""
    if "</html>" not in html:
        return "truncated", []
    parser = CardParser(marks)
    parser.feed(html)
    parser.close()
    if not parser.any_badge:
        return "not_ready", []
    return None, parser.cards


def _cards(pages: pa.RecordBatch, marks: CardMarks) -> pa.RecordBatch:
    rows = []
    for page_id, captured_us, html in zip(*(pages[c].to_pylist() for c in ("page_id", "captured_us", "html"))):
        reason, cards = parse_page(html, marks)
        if reason is not None:
            rows.append((page_id, captured_us, None, None, None, reason))
        for pos, c in enumerate(cards):
            why = "no_name" if c["site_name"] is None else "no_badge" if c["badge"] is None else None
            rows.append((page_id, captured_us, pos, c["site_name"], c["badge"], why))
    columns = zip(*rows) if rows else [()] * len(CARD_TYPES)
    return pa.record_batch({name: pa.array(values, kind) for (name, kind), values in zip(CARD_TYPES.items(), columns)})


def _extract(batches: Iterator[pa.RecordBatch], marks: CardMarks) -> Iterator[pa.RecordBatch]:
    """Cards of a few pages at a time, so that a task's memory does not grow with the pages it receives at once."""
    for batch in batches:
        for first in range(0, len(batch), PAGES_TOGETHER):
            yield _cards(batch.slice(first, PAGES_TOGETHER), marks)


def spread_thin_input(df: DataFrame, key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key`` over all cores when its scan gives fewer tasks.

    Parsing is CPU-bound per row. A large input already arrives in many
    splits and is left as it is (no shuffle); a small input stored as one
    file or row group would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


def extract_cards(pages: DataFrame, ready_only: bool = False, marks: CardMarks = CardMarks()) -> DataFrame:
    """Cards and rejects of ``pages`` (``page_id``, ``captured_at``, ``html``).

    Output: ``page_id, card_pos, site_name, badge, reason, captured_at``.
    ``reason`` is null for a usable card. ``ready_only`` first drops, in the
    JVM, pages that cannot hold a usable card (cut short, or no badge class
    text anywhere), which spares the Python parser most skeleton pages.
    """
    src = pages.select(
        "page_id", F.unix_micros("captured_at").alias("captured_us"), "html"
    )
    if ready_only:
        src = src.filter(F.col("html").contains("</html>") & F.col("html").contains(marks.badge_class))
    cards = spread_thin_input(src, "page_id").mapInArrow(lambda batches: _extract(batches, marks), CARD_SCHEMA)
    return cards.select(
        "page_id", "card_pos", "site_name", "badge", "reason",
        F.timestamp_micros("captured_us").alias("captured_at"),
    )
