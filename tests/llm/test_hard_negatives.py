import math
import random

import pytest

from footfall.llm import hard_negatives as module
from footfall.llm.hard_negatives import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int"


def by_hand(rows):
    """Every pair compared."""
    usable = {}
    for i, vector, label in rows:
        if label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        own = (label, [math.floor(256 * x) for x in vector])
        usable[i] = min(usable.get(i, own), own)
    out = []
    for a in (i for i in usable if i % 100 == 0):
        score = lambda i: sum(x * y for x, y in zip(usable[a][1], usable[i][1]))
        order = sorted((i for i in usable if i != a), key=lambda i: (-score(i), i))
        for p in [i for i in order if usable[i][0] == usable[a][0]][:5]:
            fits = [n for n in order if usable[n][0] != usable[a][0] and 80 * score(p) <= 100 * score(n) <= 100 * score(p)]
            out += [(a, p, rank, n, score(p), score(n)) for rank, n in enumerate(fits[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows, slice_queries", [(2048, 4096), (97, 7)])
def test_equals_comparing_all_pairs(spark, monkeypatch, part_rows, slice_queries):
    monkeypatch.setattr(module, "PART_ROWS", part_rows)
    monkeypatch.setattr(module, "SLICE_QUERIES", slice_queries)
    dice = random.Random(5)
    # Multiples of 1/64 are exact as floats; few directions and many copies give ties.
    centres = [[dice.randint(-20, 20) / 64 for _ in range(19)] for _ in range(6)]
    rows = []
    for i in range(900):
        vector = [x + dice.choice([0, 0, 1, -1]) / 64 for x in dice.choice(centres)]
        rows.append((i, vector if i % 3 else centres[0], dice.randrange(4)))
    rows += [(1000, None, 1), (1001, [1.0, None], 1), (1002, [math.nan] * 19, 1), (1003, [math.inf] * 19, 1), (1100, centres[0], None)]
    rows += [(1200, [], 1), (1300, [0.5], 2), rows[100], (200, centres[1], 0), rows[7], (8, centres[2], 3)]
    got = hard_negatives(spark.createDataFrame(rows, ROWS).selectExpr("*", "1 as anchor_id", "2 as rank"))
    assert sorted(map(tuple, got.collect())) == by_hand(rows)


def test_parts_and_slices_meet_in_any_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(module, "PART_ROWS", 50)
    monkeypatch.setattr(module, "SLICE_QUERIES", 2)
    dice = random.Random(6)
    rows = [(i, [dice.randint(0, 60) / 64 for _ in range(8)], dice.randrange(3)) for i in range(600)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        got = hard_negatives(spark.createDataFrame(rows, ROWS)).collect()
    finally:
        spark.conf.set(merging, before)
    assert sorted(map(tuple, got)) == by_hand(rows)


def test_no_rows_and_no_partners(spark):
    assert hard_negatives(spark.createDataFrame([], ROWS)).count() == 0
    assert hard_negatives(spark.createDataFrame([(0, [1.0], 1)], ROWS)).count() == 0
