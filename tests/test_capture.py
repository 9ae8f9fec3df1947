"""Page capture: cards rendered from known rows come back out exactly."""

import datetime as dt
import html

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.operators.html_cards import CardMarks, _extract, parse_page
from footfall.plans import capture as cap

# Pages and site names below are made up for the test.
CAPTURED = dt.datetime(2024, 3, 4, 1, 0, 20, tzinfo=dt.timezone.utc)  # 09:00:20 local


def _card(name, badge, extra_class="", name_markup=None):
    shown = name_markup if name_markup is not None else html.escape(name)
    badge_html = "" if badge is None else (
        f'<span class="chakra-badge css-1">{html.escape(badge)}</span>')
    return (f'<div class="css-x chakra-card__body {extra_class}">'
            f'<p class="chakra-text css-2">{shown}</p>{badge_html}</div>')


def _page(cards, footer=True, complete=True):
    body = "".join(cards)
    if footer:
        body += ('<div class="chakra-card__body-x"><p class="chakra-text">Footer</p>'
                 '<span class="chakra-badge">99% full</span></div>')
    page = f"<!DOCTYPE html><html><head><title>t</title></head><body>{body}</body>"
    return page + "</html>" if complete else page


def test_round_trip_of_rendered_cards():
    rows = [("PulseFit @ Korvale Heights 412", "45% full"),
            ("Swim & Gym @ Zéro Point 3", "Closed"),
            ("CoreHall @ A<B> Wharf 1 ", "\t100 % full "),
            ("Fitness Hub 9", "4.5% full")]
    reason, cards = parse_page(_page([_card(n, b) for n, b in rows]))
    assert reason is None
    assert [(c["site_name"], c["badge"]) for c in cards] == rows


def test_name_text_includes_markup_children_and_only_the_first_name():
    page = _page([
        '<div class="chakra-card__body"><p class="chakra-text">Meridian <b>Quay</b> Hub</p>'
        '<p class="chakra-text">second</p><span class="chakra-badge">5% full</span></div>'])
    assert parse_page(page)[1] == [{"site_name": "Meridian Quay Hub", "badge": "5% full"}]


def test_page_and_card_rejects():
    assert parse_page(_page([_card("a", "5% full")], complete=False)) == ("truncated", [])
    skeleton = _page(['<div class="chakra-card__body"><p class="chakra-text">a</p></div>'],
                     footer=False)
    assert parse_page(skeleton)[0] == "not_ready"
    _, cards = parse_page(_page([_card("a", None), _card("b", "7% full")]))
    assert cards == [{"site_name": "a", "badge": None}, {"site_name": "b", "badge": "7% full"}]


def test_capture_rows_are_cleaned_and_stamped(spark):
    pages = [(1, CAPTURED, _page([_card("a", "45% full"), _card("b", "45% Full"),
                                  _card("c", None)])),
             (2, CAPTURED, _page([_card("d", "full")], complete=False))]
    df = spark.createDataFrame(pages, "page_id long, captured_at timestamp, html string")
    got = sorted((r.site_name, r.capacity_text, r.as_of) for r in cap.capture(df).collect())
    assert got == [("a", "45", "2024-03-04 09:00:20"), ("b", "45 Full", "2024-03-04 09:00:20")]
    rejects = sorted((r.page_id, r.reason) for r in cap.card_rejects(df).collect())
    assert rejects == [(1, "no_badge"), (2, "truncated")]


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_every_page_yields_cards_or_a_reason(spark, scale):
    import os
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale,
                                            "capacity_pages.parquet"))
    cards = cap.capacity_cards(pages).select("page_id").distinct()
    rejected = cap.card_rejects(pages).filter(F.col("card_pos").isNull()).select("page_id")
    covered = cards.union(rejected).distinct().count()
    assert covered == pages.count()


def test_pages_with_new_class_names_give_the_same_cards(spark):
    names = [f"Hall {i} & Pool" for i in range(6)]
    pages = [(i, CAPTURED, _page([_card(n, f"{10 * i + j}% full" if j else "Closed") for j, n in enumerate(names)])) for i in range(4)]
    pages += [(9, CAPTURED, _page([_card("Hall 1 & Pool", "3% full")], complete=False))]
    new = {"chakra-card__body-x": "k1", "chakra-card__body": "k2", "chakra-text": "k3", "chakra-badge": "k4", "css-x": "k5", "css-1": "k6", "css-2": "k7"}
    redesigned = []
    for i, at, text in pages:
        for old, token in new.items():
            text = text.replace(old, token)
        redesigned.append((i, at, text))
    schema = "page_id long, captured_at timestamp, html string"
    venues = spark.createDataFrame([(n,) for n in names[:2]] + [("On no page",)], "site_name string")
    got = cap.capture_redesigned(spark.createDataFrame(redesigned, schema), venues)
    want = cap.capture(spark.createDataFrame(pages, schema))
    assert want.count() == 24 and sorted(got.collect()) == sorted(want.collect())
    assert cap.capture_redesigned(spark.createDataFrame(redesigned, schema), venues.limit(0)).count() == 0


def test_cards_are_handed_on_after_a_few_pages():
    page = _page([_card("A", "5% full"), _card("B", "6% full")])
    received = pa.record_batch({"page_id": list(range(1000)), "captured_us": [0] * 1000, "html": [page] * 1000})
    sizes = [len(cards) for cards in _extract(iter([received]), CardMarks())]
    assert sum(sizes) == 2000 and max(sizes) <= 200
