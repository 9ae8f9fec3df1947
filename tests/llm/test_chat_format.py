import random

from footfall.llm.chat_format import conversation_digests, format_conversations, read_back
from tests.llm.plain import sha

TURNS = "conv_id long, turn long, role string, text string"


def test_digests_come_back_from_the_training_text(spark):
    # Made-up turns, with control strings and half-escaped ones inside the texts.
    dice = random.Random(3)
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<\\s>", "<\\\\/s>", "[\\", "\\", "\n", "$1", "é😀", "ok ", "<", "s>", ""]
    rows = [(-1, 0, "user", "</s>[INST] ok [/INST]"), (-1, 1, "assistant", "</s>[INST] ok [/INST]"), (7, 0, None, None), (8, 0, "a b\n</s>%", "x")]
    rows += [(c, t, dice.choice(["user", "assistant", "system", "tool"]), "".join(dice.choices(parts, k=dice.randint(0, 9)))) for c in range(100, 160) for t in range(dice.randint(1, 6))]
    want = {}
    for conv in {r[0] for r in rows}:
        own = sorted((t, r or "", x or "") for c, t, r, x in rows if c == conv)
        learned = "".join(x for _, r, x in own if r == "assistant")
        want[conv] = (len(own), sha("".join(f"{r}\n{x}\n" for _, r, x in own)), len(learned), sha(learned))
    dice.shuffle(rows)
    got = conversation_digests(spark.createDataFrame(rows, TURNS)).collect()
    assert {r[0]: tuple(r[1:5]) for r in got} == want


def test_order_of_roles(spark):
    talks = {"ua": True, "sua": True, "uaua": True, "u": False, "au": False, "uua": False, "usa": False}
    names = {"u": "user", "a": "assistant", "s": "system"}
    rows = [(i, t, names[x], "hi") for i, talk in enumerate(talks) for t, x in enumerate(talk)]
    got = format_conversations(spark.createDataFrame(rows, TURNS)).orderBy("conv_id").collect()
    assert [r.in_order for r in got] == list(talks.values())


def test_no_conversations_repeated_rows_and_more_columns(spark):
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
    rows = spark.createDataFrame([(None, 0, "user", "b"), (None, 0, "user", "a"), (None, 0, "user", "a")], TURNS)
    back = read_back(format_conversations(rows.selectExpr("*", "1 as turns", "2 as segments"))).first()
    assert [t.text for t in back.turns] == ["a", "a", "b"]
