import random

import pytest

from footfall.llm.substring_dedup import drop_earlier_passages
from tests.llm.plain import documents, words


def expected(rows: list[tuple], window: int) -> dict:
    """Every window against the windows of all documents with a smaller id."""
    first: dict[tuple, int] = {}
    for doc, text in rows:
        own = words(text)
        for i in range(len(own) - window + 1):
            key = tuple(own[i : i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, text in rows:
        own, gone = words(text), set()
        for i in range(len(own) - window + 1):
            if first[tuple(own[i : i + window])] < doc:
                gone |= set(range(i, i + window))
        out[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    return out


@pytest.mark.parametrize("window", [3, 13])
def test_same_as_comparing_every_window(spark, window, many_parts):
    dice = random.Random(window)
    passage = [dice.choice("abcdefgh") + str(i) for i in range(40)]
    texts = [None, "", " \t\n", "one", " ".join(passage), " ".join(passage), " ".join(passage[:20]), "la " * 60]
    for _ in range(60):
        a, b = sorted(dice.sample(range(40), 2))
        own = [dice.choice(["the", "of", "é", "ß"]) for _ in range(dice.randint(0, 30))]
        texts.append(dice.choice([" ", "\n", "\x0b"]).join([*own, *passage[a:b], *own]))
    ids = list(range(len(texts)))
    dice.shuffle(ids)
    out = drop_earlier_passages(documents(spark, texts, ids), window).select("row.doc_id", "n_words", "n_removed", "kept").collect()
    assert {r[0]: tuple(r[1:]) for r in out} == expected(list(zip(ids, texts)), window)


def test_one_id_counts_as_one_document_and_null_comes_last(spark):
    text = " ".join(f"w{i}" for i in range(20))
    out = drop_earlier_passages(documents(spark, [text, text, text], [5, 5, None])).select("row.doc_id", "n_removed", "n_paths").collect()
    assert sorted(map(tuple, out), key=str) == [(5, 0, 0), (5, 0, 0), (None, 20, 1)]


def test_no_documents_and_clashing_columns(spark):
    assert drop_earlier_passages(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b"]).selectExpr("*", "'x' as kept", "1 as part", "2 as place", "3 as row")
    assert drop_earlier_passages(docs).select("row.kept", "row.part", "row.row", "n_words").first() == ("x", 1, 3, 2)
