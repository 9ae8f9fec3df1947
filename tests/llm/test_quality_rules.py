import random
import re
from collections import Counter

from footfall.llm.quality_rules import apply_quality_rules
from tests.llm.plain import documents, words


def measures(text):
    """The plain counts, one loop each."""
    own = words(text)
    windows = Counter(tuple(own[i : i + 5]) for i in range(len(own) - 4))
    again = {j for i in range(len(own) - 4) if windows[tuple(own[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    failed = len(own) < 10 or 100 * len(again) > 20 * len(own)
    return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed


def test_measures_match_plain_counts(spark):
    dice = random.Random(5)
    texts = [None, "", "\n\n", "a b c d e", "a " * 30, "x\ny\nx\n x\n\n\n", "é😀 # * $ % & | < >", "  \x0b\x0c\r word"]
    for _ in range(120):
        texts.append(dice.choice(" \n").join(dice.choice(["a", "b", "c|", "d", "e\n", "f.", "é"]) for _ in range(dice.randint(1, 80))))
    out = apply_quality_rules(documents(spark, texts)).orderBy("row.doc_id").select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert [tuple(r) for r in out] == [measures(t) for t in texts]


def test_lines_that_fail_go_and_documents_that_lose_much_are_rejected(spark):
    # Made-up lines: prose, a menu, a notice, a shout and a list of words.
    prose = "The ferry left the harbour at nine, and nobody on the pier waved."
    menu = "Home | News | Boats | Prices | Contact"
    junk = ["All rights reserved.", "BUY NOW!!! CHEAP!!! BOATS!!!", "ferry pier boat harbour wave nine"]
    texts = [f"{prose}\n{menu}", "\n".join([prose, "", menu, *junk]), "\n".join([menu, *junk]), f"Timetable\n{prose}"]
    out = apply_quality_rules(documents(spark, texts)).orderBy("row.doc_id").select("cleaned", "kept").collect()
    assert [tuple(r) for r in out] == [(prose, True), (f"{prose}\n", False), ("", False), (texts[3], True)]


def test_no_documents_and_clashing_columns(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
    docs = documents(spark, ["a b"]).selectExpr("*", "1 as t", "2 as n", "3 as kept")
    assert apply_quality_rules(docs).select("row.t", "row.n", "row.kept", "n_words").first() == (1, 2, 3, 2)
