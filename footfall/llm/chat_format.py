"""Write conversations as training text with a loss mask, and read them back.

A template says how a turn begins and ends and which roles are learned from. A
finite-state machine over the roles tells whether the turns come in order.
Control strings inside a text get a backslash after their first character (one
more, if they have some already), which reading back removes again, so no text
can end its own turn. Column expressions only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    """``begin``, role, ``then``, text, ``end`` for each turn; order maps "state>role" to the next state."""

    begin: str
    then: str
    end: str
    learned: tuple[str, ...]
    order: dict[str, str]
    #: What follows the first character of each control string, as a pattern.
    controls: str


INSTRUCT = Template(
    begin="<s>",
    then="\n",
    end="</s>",
    learned=("assistant",),
    order={
        "start>system": "system", "start>user": "user", "system>user": "user",
        "user>assistant": "assistant", "assistant>user": "user",
    },
    controls=r"/?(?:s>|INST\])",
)


def escaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={template.controls})", r"$1\\$2")


def unescaped(text: Column, template: Template) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={template.controls})", "$1$2")


def format_conversations(turns: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id; ``segments``, an array of (text, loss) whose texts joined
    are the training text; ``in_order``, whether the roles follow the template
    from a first to a last answer. Turns with equal numbers go by role, then
    text; repeated rows stay. A null text or role counts as empty, and a null
    conv_id is a conversation of its own. Other columns are ignored.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    grouped = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("turn"), empty("role").alias("role"), empty("text").alias("text")))).alias("turns")
    )
    steps = F.create_map(*[F.lit(x) for pair in template.order.items() for x in pair])
    state = F.aggregate("turns", F.lit("start"), lambda s, t: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(">"), t.role)), F.lit("broken")))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.begin), F.url_encode(t.role), F.lit(template.then)).alias("text"), F.lit(False).alias("loss")),
        F.struct(escaped(t.text, template).alias("text"), t.role.isin(*template.learned).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
    )))
    return grouped.select("conv_id", segments.alias("segments"), (state == "assistant").alias("in_order"))


def read_back(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """The training text, its turns (role, text), and the plain text under the loss mask."""
    whole = formatted.select("conv_id", "in_order", F.array_join("segments.text", "").alias("formatted"), "segments")
    pieces = F.filter(F.split("formatted", template.end), lambda x: x != "")
    body = lambda x: F.substring(x, F.instr(x, template.then) + F.lit(len(template.then)), F.char_length(x))
    turns = F.transform(pieces, lambda x: F.struct(
        F.url_decode(F.substring(F.substring_index(x, template.then, 1), F.lit(len(template.begin) + 1), F.char_length(x))).alias("role"),
        unescaped(body(x), template).alias("text"),
    ))
    learned = F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescaped(s.text, template))
    return whole.select("conv_id", "in_order", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, lengths and digests of its turns and of the text learned from, read back from the training text."""
    back = read_back(format_conversations(turns))
    plain = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(plain, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "in_order",
    )
