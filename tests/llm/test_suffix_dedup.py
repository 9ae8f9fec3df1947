import random
from collections import Counter

import pytest

from footfall.llm.arrays import CHUNK_BYTES
from footfall.llm.suffix_dedup import drop_repeated_passages
from tests.llm.plain import documents


def expected(texts: list, length: int) -> list:
    """Count every passage of the corpus, then cut what lies in one with a count over 1."""
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for x in data:
        for i in range(len(x) - length + 1):
            seen[x[i : i + length]] = seen.get(x[i : i + length], 0) + 1
    out = []
    for x in data:
        gone = set()
        for i in range(len(x) - length + 1):
            if seen[x[i : i + length]] > 1:
                gone.update(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        out.append((len(x), len(gone), spans, bytes(c for i, c in enumerate(x) if i not in gone)))
    return out


@pytest.mark.parametrize("length", [1, 7, 40, 400])
def test_same_as_comparing_every_passage(spark, length, many_parts):
    dice = random.Random(length)
    passage = "".join(dice.choice("abcdefgh éß\n") for _ in range(3 * length + 20))
    texts = [None, "", "x", passage, passage, passage[: length + 3], "a" * (2 * length + 5), "ab" * length, "line \n" * length]
    for _ in range(50):
        a, b = sorted(dice.sample(range(len(passage)), 2))
        own = "".join(dice.choice("xyz") for _ in range(dice.randint(0, length)))
        texts.append(own + passage[a:b] + own[::-1] + passage[a : (a + b) // 2])
    out = drop_repeated_passages(documents(spark, texts), length).orderBy("row.doc_id").select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert [(a, b, c, bytes(d)) for a, b, c, d in out] == expected(texts, length)


def test_no_documents_and_clashing_columns(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b"]).selectExpr("*", "'x' as kept", "1 as part", "3 as row")
    assert drop_repeated_passages(docs).select("row.kept", "row.part", "row.row", "n_bytes").first() == ("x", 1, 3, 3)


def test_text_has_no_half_characters(spark):
    docs = documents(spark, ["aéb" + "xyz", "cèb" + "xyz", "plain é"])
    got = drop_repeated_passages(docs, 4, as_text=True).orderBy("row.doc_id").select("kept").collect()
    assert [r.kept for r in got] == ["aé", "cè", "plain é"]
    got = drop_repeated_passages(documents(spark, ["aéb", "c\u0129b"]), 2, as_text=True).orderBy("row.doc_id").select("kept").collect()
    assert [r.kept for r in got] == ["a", "c"]


def test_words_same_as_comparing_every_passage(spark, many_parts):
    dice = random.Random(3)
    passage = dice.choices(["a", "bc", "é", "def"], k=60)
    texts = [None, "", "a", " ".join(passage)]
    for _ in range(60):
        a, b = sorted(dice.sample(range(60), 2))
        texts.append(dice.choice([" ", "\n", "  "]).join([*dice.choices("xyz", k=dice.randint(0, 7)), *passage[a:b], *dice.choices("xyz", k=3)]))
    split = [(t or "").split() for t in texts]
    seen = Counter(tuple(x[i : i + 7]) for x in split for i in range(len(x) - 6))
    gone = [{j for i in range(len(x) - 6) if seen[tuple(x[i : i + 7])] > 1 for j in range(i, i + 7)} for x in split]
    got = drop_repeated_passages(documents(spark, texts), 400, as_text=True, words=7).orderBy("row.doc_id").collect()
    assert [r.kept.split() for r in got] == [[w for i, w in enumerate(x) if i not in g] for x, g in zip(split, gone)]
    counted = drop_repeated_passages(documents(spark, texts), 400, words=7, cut_words=False).orderBy("row.doc_id").collect()
    assert [r.n_in_word_passages for r in counted] == [r.n_removed for r in got]
    assert [bytes(r.kept).decode() for r in counted] == [t or "" for t in texts]


def test_texts_longer_than_a_chunk(spark):
    dice = random.Random(8)
    passage = "".join(dice.choices("abcd ", k=3000))
    texts = ["".join(dice.choices("abcdefgh", k=size)) + passage[:size] for size in (CHUNK_BYTES + 9, 600_000, 700_000, 5)]
    out = drop_repeated_passages(documents(spark, texts), 30).orderBy("row.doc_id").select("n_bytes", "n_removed", "n_spans", "kept").collect()
    assert [(a, b, c, bytes(d)) for a, b, c, d in out] == expected(texts, 30)
