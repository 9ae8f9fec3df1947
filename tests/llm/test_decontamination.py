import pickle
import random
import re

import pyarrow as pa

from footfall.llm import arrays, decontamination
from footfall.llm.decontamination import find_benchmark_passages
from tests.llm.plain import documents

ITEMS = "item_id long, text string"


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(texts, items, window):
    out = []
    for text in texts:
        own, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            test = plain_words(passage)
            size = min(window, len(test))
            for i in range(len(test) - size + 1 if size else 0):
                for j in range(len(own) - size + 1):
                    if own[j : j + size] == test[i : i + size]:
                        hit |= set(range(j, j + size))
                        found.add(str(item))
        out.append((len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)))
    return out


def test_same_as_trying_every_window(spark, monkeypatch):
    dice = random.Random(2)
    word = lambda: dice.choice(["Of", "the", "é", "a1", "Zed", "pier", "Ää"])
    items = [(i, dice.choice(" -,").join(word() for _ in range(dice.randint(0, 9)))) for i in range(20)] + [(3, "the pier the pier the pier"), (99, None), (100, "!?")]
    texts = [None, "", "...", "the " * 700] + [" ".join(word() for _ in range(dice.randint(0, 60))) for _ in range(50)]
    texts += [" ".join(["x"] * dice.randint(0, 300)) + "; " + (items[dice.randrange(20)][1] or "") + " y" for _ in range(60)]
    passages = spark.createDataFrame(items, ITEMS)
    for size, chunk in ((decontamination.BLOCK_BYTES, arrays.CHUNK_BYTES), (300, arrays.CHUNK_BYTES), (decontamination.BLOCK_BYTES, 100)):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        monkeypatch.setattr(arrays.text_chunks, "__defaults__", (chunk,))
        got = find_benchmark_passages(documents(spark, texts), passages, 5).orderBy("row.doc_id").select("n_words", "n_hit", "items", "contaminated").collect()
        assert [tuple(r) for r in got] == expected(texts, items, 5)


def test_table_of_test_strings_stays_small():
    dice = random.Random(5)
    texts = [" ".join(str(dice.randrange(10**5)) for _ in range(100)) for _ in range(1000)]
    items = pa.table({"id": [str(i) for i in range(1000)], "text": texts})
    found = decontamination.patterns_of(items, 13)
    assert len(found) == 1 and len(pickle.dumps(found)) < 10 * sum(map(len, texts))


def test_empty_tables_and_clashing_columns(spark):
    items = spark.createDataFrame([(None, "one two")], ITEMS)
    assert find_benchmark_passages(documents(spark, []), items).count() == 0
    docs = documents(spark, ["ONE two three"]).selectExpr("*", "1 as hits", "2 as items", "3 as row")
    assert find_benchmark_passages(docs, items).select("row.hits", "row.items", "n_hit", "items").first() == (1, 2, 2, [""])
    assert find_benchmark_passages(docs, items.limit(0)).select("n_words", "n_hit", "items", "contaminated").first() == (3, 0, [], False)
