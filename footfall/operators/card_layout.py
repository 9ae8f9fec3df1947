"""Learn where cards, names and badges stand on pages whose class names are new.

Known site names tell where names are, and texts such as ``45% full`` where
badges are. A card is the closest element around one name and a badge. The class
token that marks most of these elements is taken for each of the three. What a
token is called plays no part, so any renaming gives the same cards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import capacity_pct, clean_capacity, strip_edge_space
from footfall.operators.html_cards import CardMarks, CardParser

#: About so many pages, drawn by a hash of their id, are read to learn from; a layout holds for all pages.
LEARNED_FROM = 400
#: Longer texts are neither names nor badges.
LONGEST_TEXT = 300

ELEMENTS = "page_id long, element int, tag string, tokens array<string>, around array<int>, leaf boolean, text string"


class _Outline(CardParser):
    """Lists every element with its text and the elements around it."""

    def __init__(self) -> None:
        super().__init__()
        self.elements: list[dict] = []
        self.open: list[dict] = []

    def _pop_to(self, depth: int) -> None:
        del self.stack[depth:], self.open[depth:]

    def _open(self, tag: str, classes: list[str], void: bool) -> None:
        element = {"element": len(self.elements), "tag": tag, "tokens": classes, "around": [e["element"] for e in self.open], "leaf": True, "text": ""}
        if self.open:
            self.open[-1]["leaf"] = False
        self.elements.append(element)
        if not void:
            self.stack.append(tag)
            self.open.append(element)

    def handle_data(self, data: str) -> None:
        for element in self.open:
            if len(element["text"]) <= LONGEST_TEXT:
                element["text"] += data


def _outlines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        for page_id, html in zip(pages["page_id"], pages["html"]):
            outline = _Outline()
            outline.feed(html)
            outline.close()
            if outline.elements:
                yield pd.DataFrame(outline.elements).assign(page_id=page_id)


def _most_common_token(found: DataFrame, elements: DataFrame) -> tuple[str, str] | None:
    """Tag and class token that mark most of the elements ``found``; of equals the rarer elsewhere, then the earlier in the attribute."""
    tokens = lambda df: df.select("tag", F.posexplode("tokens").alias("place", "token"))
    hits = tokens(found).groupBy("tag", "token").agg(F.count("*").alias("hits"), F.avg("place").alias("place"))
    total = tokens(elements).groupBy("tag", "token").agg(F.count("*").alias("total"))
    best = hits.join(total, ["tag", "token"]).orderBy(F.desc("hits"), "total", "place").first()
    return best and (best.tag, best.token)


def learned_marks(pages: DataFrame, venues: DataFrame) -> CardMarks | None:
    """The marks of cards on ``pages``, from the ``site_name`` values of ``venues``; none if no known name has a badge."""
    share = min(1, LEARNED_FROM / max(1, pages.count()))
    some = pages.filter(F.pmod(F.xxhash64("page_id"), F.lit(1 << 40)) < int(share * (1 << 40)))
    elements = some.filter(F.col("html").contains("</html>")).select("page_id", "html").mapInPandas(_outlines, ELEMENTS).checkpoint()
    texts = elements.filter(F.length("text") <= LONGEST_TEXT).withColumn("text", strip_edge_space("text"))
    known = venues.select(strip_edge_space("site_name").alias("text")).distinct()
    names = texts.join(known, "text", "left_semi")
    badges = texts.filter("leaf").filter(capacity_pct(clean_capacity("text")).isNotNull())

    around = lambda df, own: df.select("page_id", F.col("text").alias(own), F.posexplode("around").alias("depth", "element"))
    one_name = around(names, "name").groupBy("page_id", "element", "depth").agg(F.count_distinct("name").alias("n"), F.min("name").alias("name")).filter("n = 1")
    with_badge = one_name.join(around(badges, "badge").select("page_id", "element").distinct(), ["page_id", "element"])
    closest = with_badge.groupBy("page_id", "name").agg(F.max_by("element", "depth").alias("element"))
    cards = elements.join(closest.select("page_id", "element"), ["page_id", "element"], "left_semi")
    in_cards = lambda df: df.select("*", F.explode("around").alias("card")).join(
        closest.select("page_id", F.col("element").alias("card")).distinct(), ["page_id", "card"], "left_semi")

    card, name, badge = (_most_common_token(found, elements) for found in (cards, in_cards(names), in_cards(badges)))
    if not (card and name and badge):
        return None
    return CardMarks(card[1], *name, *badge)
