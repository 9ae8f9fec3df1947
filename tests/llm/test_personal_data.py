import random
import re

import numpy as np
import pytest

from footfall.llm import personal_data as module
from footfall.llm.char_tagger import decode
from footfall.llm.personal_data import (
    KINDS, corpus_snippets, find_personal_data, labelled_windows, pattern_spans, personal_data, reconciled, span_digests, tagged_spans, trained_tagger,
)
from tests.llm.plain import documents, sha

# All addresses and numbers here are made up.
SNIPPETS = ["Once a small river ran by the old mill, and nobody knew why. ", "Der alte Müller schlief; es war Nacht.\nAm Morgen ging er fort. "] * 3


@pytest.fixture(scope="module")
def tagger():
    return trained_tagger(SNIPPETS)


def plain_spans(text):
    """The definitions, taken literally."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    out = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(x) for x in m.group() if x in "0123456789"]
            luhn = sum(x if i % 2 == 0 else 2 * x - 9 * (x > 4) for i, x in enumerate(digits[::-1])) % 10 == 0
            good = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else 0, 13 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15]
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_patterns_equal_their_definitions():
    dice = random.Random(2)
    parts = ["a", "Z9", "@", "@x.de", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0007", "1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567", "é", "\n", "%"]
    for _ in range(4000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "1." * 10**6, "a.@" * 10**5, "+1" + " " * 10**6, "1 " * 10**6])
def test_very_long_texts_take_linear_time(text):
    pattern_spans(text)


def test_held_out_items_are_found(tagger):
    seen, tags = labelled_windows(["A grey cat sat on the roof and slept. ", "Rien ne va plus, dit-il.\n"], 600, seed=77)
    got, want = (set(zip(*[x.tolist() for x in tagged_spans(t)])) for t in (decode(tagger, seen), tags))
    assert len(got & want) > 0.8 * len(got) and len(got & want) > 0.8 * len(want)


def test_learned_spans_add_to_exact_ones(tagger):
    wrong_digit, long = "My card is 4111 1111 1111 1112, thanks.", "The mill stood still. " * 50
    clean = ["Licensed under CC BY-NC 4.0.", "version 3. of the mill", 'token = "81c09b8e90e7e8c9575180f595f646cf29690541"', long, ""]
    found = personal_data([wrong_digit, f"{long}Write to ana@example.org. {long}4111111111111112 {long}", *clean], tagger)
    assert [(s["kind"], s["start"], s["learned"]) for s in found[0]] == [("card", 11, True)]
    assert [(s["kind"], s["learned"]) for s in found[1]] == [("email", False), ("card", True)]
    assert not any(found[2:])


def test_windows_are_joined_and_the_most_votes_win():
    text = "x 1234567890 1234567890 y"
    # Two halves of one span, a rival with fewer votes, and one that meets a fixed span.
    assert reconciled(text, [], [(2, 2, 8), (2, 8, 23), (3, 13, 23)]) == [(2, 2, 23)]
    assert reconciled(text, [(0, 0, 3)], [(2, 2, 12), (3, 13, 23)]) == [(3, 13, 23)]
    assert reconciled(text, [], [(2, 2, 6)]) == []


def test_tags_become_spans():
    tags = np.array([[0, 1, 1, 2], [3, 3, 3, 3]]).T
    assert [x.tolist() for x in tagged_spans(tags)] == [[0, 0, 1], [0, 1, 2], [1, 3, 0], [3, 4, 4]]


def test_documents_with_nulls_repeats_and_clashing_columns(spark, tagger, monkeypatch):
    monkeypatch.setattr(module, "TOGETHER", 3)
    texts = ["ana@example.org", None, "", "ana@example.org", "mail bo@example.org or 10.0.0.1 " * 40]
    docs = documents(spark, texts).selectExpr("*", "1 as spans", "2 as row")
    got = sorted(find_personal_data(docs, tagger).select("row.doc_id", "row.spans", "spans").collect())
    assert [len(r[2]) for r in got] == [1, 0, 0, 1, 80] and got[0][1] == 1
    assert [s.kind for s in got[4][2]] == ["email"] * 40 + ["ip"] * 40
    assert find_personal_data(documents(spark, []), tagger).count() == 0
    assert corpus_snippets(documents(spark, [None, ""])) == []
    assert len(corpus_snippets(documents(spark, [f"{i} " * 500 for i in range(500)] * 2))) == module.SNIPPETS
    assert KINDS == ("email", "ip", "card", "phone")


def test_digests_of_documents(spark, tagger):
    card, mail = "Card 4111111111111111 or 4111111111111112.", "é ana@example.org, bo@example.org"
    got = {r[0]: tuple(r)[1:] for r in span_digests(documents(spark, [card, mail, None]), tagger).collect()}
    assert got == {
        0: (0, 0, 1, 0, sha("card:5:21"), "card:5:21,card:25:41"),
        1: (2, 0, 0, 0, sha("email:2:17,email:19:33"), "email:2:17,email:19:33"),
        2: (0, 0, 0, 0, sha(""), ""),
    }
