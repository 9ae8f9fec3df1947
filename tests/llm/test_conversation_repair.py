import heapq
import random

from footfall.llm.conversation_repair import repair_conversations, repair_digests
from tests.llm.plain import sha, words

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {("start", "s"): "opened", ("start", "u"): "asked", ("opened", "u"): "asked", ("asked", "a"): "answered", ("answered", "u"): "asked"}


def cheapest(rows):
    """All ways to edit the rows (role, text, fault), cheapest first, then by the alphabet."""
    waiting = [(0, "", 0, "start", ())]
    while True:
        cost, audit, i, state, made = heapq.heappop(waiting)
        if i == len(rows) and state in ("start", "answered"):
            return cost, audit, made
        for role in ("user", "assistant"):
            if (state, role[0]) in NEXT and len(audit) < len(rows) * 2 + 2:
                heapq.heappush(waiting, (cost + 3, audit + "I", i, NEXT[state, role[0]], (*made, (role, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(waiting, (cost + 4, audit + "D", i + 1, state, made))
            for edit, price, new in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
                if fault not in ("blank", "duplicate") and (state, new[:1]) in NEXT:
                    heapq.heappush(waiting, (cost + price + 3 * (fault == "truncated"), audit + edit, i + 1, NEXT[state, new[:1]], (*made, (new, text))))


def by_hand(rows):
    rows = sorted(((t is not None, t or 0), " " if r is None else r, " " if x is None else x) for _, t, r, x in rows)
    marked, seen, count = [], set(), dict(blank=0, duplicate=0, truncated=0)
    for _, role, text in rows:
        fault = "blank" if not words(text) else "duplicate" if (role, text) in seen else "" if words(text)[-1][-1] in ".!?" else "truncated"
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            count[fault] += 1
    turns = {t for (known, t), _, _ in rows if known}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, made = cheapest(marked)
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *count.values(), illegal, cost, audit, sha("\n".join(f"{r}:{x}" for r, x in made))


def test_equals_trying_all_edits(spark):
    # Made-up conversations with missing, repeated, blank and cut-off turns in any order of roles.
    dice = random.Random(11)
    texts = ["Hi.", "Hi", "Yes!\n", "Why? ", "No,", "", " \t", "a b", "Ü?", None, "x. "]
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "", None]
    rows = [(c, dice.choice([None, *range(8)]), dice.choice(roles), dice.choice(texts)) for c in range(250) for _ in range(dice.randint(1, 6))]
    rows += [(900, t, "user" if t % 2 else "assistant", f"{t}.") for t in range(3, 9)]
    ids = spark.createDataFrame(rows + [(-5, 0, None, None)], TURNS)
    got = {r[0]: tuple(r)[1:] for r in repair_digests(spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as cost", "2 as copy"), ids).collect()}
    assert got.pop(-5) == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert got == {c: by_hand([r for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns_and_a_long_talk(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "user", "Well."), (1, 3, "assistant", "Bye.")]
    rows += [(2, t, ("user", "assistant")[t % 2], f"{t}.") for t in range(3000)]
    table = spark.createDataFrame(rows, TURNS)
    one, two = repair_conversations(table, table).orderBy("conv_id").collect()
    assert (one.audit, one.cost, one.illegal) == ("KKIKK", 3, 1)
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi?"), ("assistant", ""), ("user", "Well."), ("assistant", "Bye.")]
    assert two.audit == "K" * 3000 and two.cost == two.gaps == 0


def test_no_conversations_and_null_ids(spark):
    assert repair_digests(spark.createDataFrame([], TURNS), spark.createDataFrame([], TURNS)).count() == 0
    table = spark.createDataFrame([(None, 0, "user", "a."), (None, 1, "assistant", "b.")], TURNS)
    assert [r.audit for r in repair_digests(table, table).collect()] == ["KK"]
