import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from footfall.llm import sharding
from footfall.llm.sharding import assign_shards
from tests.llm.plain import documents


def shards_of(docs, most):
    found = defaultdict(list)
    for r in assign_shards(docs, most).select("row.doc_id", "n_bytes", "shard", "depth").collect():
        assert len(r.shard) == r.depth
        found[r.shard].append((r.doc_id, r.n_bytes))
    return found


def test_each_row_lands_once_in_a_shard_that_fits(spark):
    texts = [None, "", "é" * 700] + ["x" * (i % 97) for i in range(400)]
    found = shards_of(documents(spark, texts), 1000)
    assert sorted(i for own in found.values() for i, _ in own) == list(range(len(texts)))
    assert all(sum(n for _, n in own) <= 1000 or len(own) == 1 for own in found.values())
    names = sorted(found)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


@pytest.mark.parametrize("sizes, most, broadcast", [([60] * 300, 100, True), (range(400), 1500, False), ([5], 100, True)])
def test_same_shards_as_splitting_bit_by_bit(spark, monkeypatch, sizes, most, broadcast):
    monkeypatch.setattr(sharding, "BROADCAST_SHARDS", sharding.BROADCAST_SHARDS if broadcast else 0)
    dice = random.Random(4)
    docs = documents(spark, ["".join(dice.choices("abcdef", k=n)) for n in sizes])
    rows = [(f"{r[0] % 2**64:064b}", r[1], r[2]) for r in docs.select(F.xxhash64(*docs.columns), "doc_id", F.length("text")).collect()]
    want, waiting = defaultdict(list), [("", rows)]
    least = max(0, math.ceil(math.log2(max(1, sum(sizes) / most))))
    while waiting:
        bits, own = waiting.pop()
        if len(bits) >= least and (len(own) < 2 or sum(n for *_, n in own) <= most):
            want[bits] = sorted((i, n) for _, i, n in own)
        else:
            waiting += [(bits + b, [r for r in own if r[0].startswith(bits + b)]) for b in "01"]
    assert {k: sorted(v) for k, v in shards_of(docs, most).items()} == {k: v for k, v in want.items() if v}


def test_equal_rows_spread_over_shards(spark):
    found = shards_of(documents(spark, ["y" * 100] * 200, [1] * 200), 2000)
    assert sum(map(len, found.values())) == 200 and all(sum(n for _, n in own) <= 2000 for own in found.values())


def test_no_documents_and_clashing_columns(spark):
    assert assign_shards(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b"]).selectExpr("*", "1 as hash", "2 as shard", "3 as row")
    assert assign_shards(docs).select("row.hash", "row.shard", "shard", "n_bytes").first() == (1, 2, "", 3)
