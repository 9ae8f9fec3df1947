import random
import re

import pytest

from footfall.llm import near_dedup
from footfall.llm.components import connected_components
from footfall.llm.near_dedup import near_duplicates
from tests.llm.plain import documents, words


def shingles(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def expected(rows, percent):
    """Compare all pairs, then follow links."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize(("percent", "block"), [(85, 2000), (80, 2000), (85, 7)])
def test_same_groups_as_comparing_all_pairs(spark, monkeypatch, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    dice = random.Random(percent)
    word = lambda: "".join(dice.choices("abcdeé", k=4))
    texts = [None, "", " \n", "one", "ONE", "one two", "a b c d e", "A b C d e", "a b c d f"]
    for _ in range(12):
        base = [word() for _ in range(dice.randint(5, 250))]
        for _ in range(dice.randint(1, 14)):
            near = list(base)
            for _ in range(dice.randint(0, 4)):
                near[dice.randrange(len(near))] = word().upper()
            texts.append(" ".join(near))
    ids = list(range(len(texts)))
    dice.shuffle(ids)
    got = near_duplicates(documents(spark, texts, ids), percent).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(list(zip(ids, texts)), percent)


def test_repeated_and_null_ids_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a b", "A  b", "a b", "c"], [4, 4, None, None]).selectExpr("*", "1 as name", "2 as component", "3 as task")
    assert sorted(map(tuple, near_duplicates(docs).collect()), key=str) == [(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_paths_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(i + 1, i) for i in range(50, 70, 2)] + [(90, 90), (100, 95), (100, 97)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **{i: i - i % 2 for i in range(50, 70)}, 95: 95, 97: 95, 100: 95}
