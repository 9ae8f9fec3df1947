"""Find faults in conversations and repair their turns at the least cost.

A conversation is put down as a signature, one letter per row that tells its
role and fault. Most conversations share few signatures, and different ones
share their ends. So the distinct signatures are sorted by their reversed text
and kept as an automaton whose nodes are the shared ends; each node gets, once,
the cost to go from every state of the role grammar and the first edit of the
best way. A conversation's edits are then read along its path.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
UNFINISHED_COST = 3
#: State -> role initial -> next state; an accepted talk is empty or `s?(ua)+`.
GRAMMAR = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
ACCEPTED = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}
#: Letter of a row that must go. Other rows have their role's initial, `o` for other roles, in capitals if the text breaks off.
GONE = "x"
SALT = 64
BATCH_LETTERS = 100_000
REPAIRS = "signature string, cost long, audit string, steps array<struct<row:int,role:string>>"

State = str
#: For each state the cost to go and the edit that the best way begins with; no edit at the end.
Node = dict[State, tuple[float, str]]
END: Node = {s: (0 if s in ACCEPTED else math.inf, "") for s in GRAMMAR}


def _with_inserts(node: Node) -> Node:
    """Allow turns to be put in before the node's first row; of equal costs the least letter wins."""
    node = dict(node)
    for _ in GRAMMAR:
        for state, follows in GRAMMAR.items():
            added = [(node[then][0] + COSTS[INSERT], INSERT) for role, then in follows.items() if role in ROLES]
            node[state] = min(node[state], *added)
    return node


def _before(letter: str, rest: Node) -> Node:
    """The node of a row followed by ``rest``."""
    node = {}
    for state, follows in GRAMMAR.items():
        ways = [(rest[state][0] + COSTS[DELETE], DELETE)]
        if letter != GONE:
            extra = UNFINISHED_COST * letter.isupper()
            for role, then in follows.items():
                if role == letter.lower():
                    ways.append((rest[then][0] + COSTS[KEEP] + extra, KEEP))
                elif role in ROLES:
                    ways.append((rest[then][0] + COSTS[REROLE] + extra, REROLE))
        node[state] = min(ways)
    return _with_inserts(node)


def _read(signature: str, nodes: list[Node]) -> tuple[int, str, list[dict]]:
    """Cost, edits and resulting rows; ``nodes[k]`` is the node of the last k letters."""
    state, row, audit, steps = "start", 0, [], []
    while edit := nodes[len(signature) - row][state][1]:
        audit.append(edit)
        if edit != DELETE:
            own = signature[row].lower() if edit == KEEP else next(r for r in GRAMMAR[state] if r in ROLES)
            steps.append({"row": None if edit == INSERT else row, "role": None if edit == KEEP else ROLES[own]})
            state = GRAMMAR[state][own]
        row += edit != INSERT
    return int(nodes[len(signature)]["start"][0]), "".join(audit), steps


def repairs_of_sorted(signatures: Iterator[str]) -> Iterator[tuple[str, int, str, list[dict]]]:
    """Repairs of signatures that come in the order of their reversed texts, each shared end worked out once."""
    nodes, last = [_with_inserts(END)], ""
    for signature in signatures:
        end = signature[::-1]
        shared = next((i for i, (x, y) in enumerate(zip(end, last)) if x != y), min(len(end), len(last)))
        del nodes[shared + 1 :]
        for letter in end[shared:]:
            nodes.append(_before(letter, nodes[-1]))
        last = end
        yield signature, *_read(signature, nodes)


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([
        ("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string()),
        ("steps", pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))),
    ])
    rows, size = [], 0
    for repair in repairs_of_sorted(s for batch in batches for s in batch["signature"].to_pylist()):
        rows.append(dict(zip(kinds.names, repair)))
        size += len(repair[0]) + 1
        if size > BATCH_LETTERS:
            yield pa.RecordBatch.from_pylist(rows, kinds)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, kinds)


def _marked_rows(turns: DataFrame) -> DataFrame:
    """Each row with its first fault: blank, duplicate or truncated."""
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", "turn", filled("role"), filled("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("turn")
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    )
    return rows.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


def _letter(row: Column) -> Column:
    role = F.left(row.role, F.lit(1))
    role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
    return F.when(row.fault.isin("blank", "duplicate"), GONE).when(row.fault == "truncated", F.upper(role)).otherwise(role)


def repair_conversations(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conv_id of ``ids``, with its faults and its ``repaired`` turns (role, text).

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Rows go
    by turn (nulls first), then role, then text. A null role or text counts as one
    space. A row's first fault counts: ``blank`` text, ``duplicate`` (its role and
    text came before, so of repeated rows the first stays), ``truncated`` (no stop
    at the end). ``gaps`` are missing turn numbers, ``illegal`` neighbours whose
    roles may not follow each other.

    ``audit`` has the cheapest edits that leave no turn, or an optional system
    turn and then pairs of user and assistant: K(eep), R(erole), D(elete), and
    I(nsert) an empty turn. Equally cheap ones go by the alphabet. ``cost`` sums
    ``COSTS``, and ``UNFINISHED_COST`` for each truncated row that stays.
    Conversations without rows get zeros and no turns.
    """
    rows = F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "fault")))
    talks = _marked_rows(turns).groupBy("conv_id").agg(
        rows.alias("rows"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"),
    )
    initials = F.array_join(F.transform("rows", lambda r: F.rpad(F.left(r.role, F.lit(1)), 1, " ")), "")
    pairs = F.transform(F.sequence(F.lit(1), F.size("rows")), lambda i: F.substring(initials, i, F.lit(2)))
    talks = talks.select(
        "conv_id", "rows", "blank", "duplicate", "truncated",
        (F.col("span") - F.size(F.array_distinct(F.filter("rows.turn", lambda t: t.isNotNull())))).cast("long").alias("gaps"),
        F.size(F.filter(pairs, lambda p: (F.char_length(p) == 2) & ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
        F.array_join(F.transform("rows", _letter), "").alias("signature"),
        F.pmod(F.xxhash64("conv_id"), F.lit(SALT)).alias("salt"),
    )
    ends = talks.select("signature").distinct().withColumn("end", F.reverse("signature"))
    repairs = ends.repartitionByRange("end").sortWithinPartitions("end").select("signature").mapInArrow(_repairs, REPAIRS)
    # Some signatures are very common: each salt value meets its own copy of the repairs.
    salted = repairs.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    repaired = F.transform("steps", lambda s: F.struct(
        F.coalesce(s.role, F.get("rows", s.row).role).alias("role"), F.coalesce(F.get("rows", s.row).text, F.lit("")).alias("text")
    ))
    found = talks.join(salted, ["signature", "salt"]).select(
        F.col("conv_id").alias("found_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", repaired.alias("repaired")
    )
    none = {c: F.lit(0).cast("long") for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    none |= {"audit": F.lit(""), "repaired": F.array().cast("array<struct<role:string,text:string>>")}
    return ids.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id", *[F.coalesce(c, value).alias(c) for c, value in none.items()]
    )


def repair_digests(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation, and a digest of its repaired turns."""
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t.role, F.lit(":"), t.text)), "\n")
    return repair_conversations(turns, ids).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )
