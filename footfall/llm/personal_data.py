"""Find personal data in texts: e-mail and network addresses, card and phone numbers.

Exact patterns find the regular forms. A character tagger adds what they miss,
such as card numbers with a mistyped digit, phone numbers without a country
code or addresses with spaces. It is trained on made-up items, put into snippets
of the corpus itself so that their places are known. Texts are read in
overlapping windows, each decoded on its own; spans of neighbouring windows are
then joined, and the set of spans that most windows agree on wins for the text.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.llm.char_tagger import Tagger, decode, train
from footfall.llm.exchange import packed_rows
from footfall.session import table_path

KINDS = ("email", "ip", "card", "phone")
SPANS = "spans array<struct<kind:string,start:int,end:int,learned:boolean>>"

#: Every kind holds a digit or an at sign, so windows without one are not decoded.
HINT = re.compile("[0-9@]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Windows overlap by half; the tagger takes this many at a time.
WINDOW, TOGETHER = 96, 512
#: The shortest span that the tagger may add.
LEAST_LENGTH = 7
#: Snippets of the corpus, and labelled windows made from them, that train the tagger.
SNIPPETS, EXAMPLES = 400, 4000

#: Character classes: ASCII signs have their own, digits and letters share one each; 0 is beyond the text.
_classes = np.arange(129, dtype=np.uint8)
_classes[0] = 1
_classes[ord("0") : ord("9") + 1] = ord("0")
_classes[ord("a") : ord("z") + 1] = ord("a")
_classes[ord("A") : ord("Z") + 1] = ord("A")


def passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches of the exact patterns, in that order."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            free = found.end()
            spans.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups()):
            spans.append((1, *m.span()))
    for kind, pattern, least, most in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m.group())
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def letters(text: str) -> np.ndarray:
    """The class of every code point."""
    return _classes[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


def made_up_item(dice: random.Random) -> tuple[int | None, str]:
    """A made-up piece of personal data with its kind, or other text with digits."""
    number = lambda n: "".join(dice.choices("0123456789", k=n))
    word = lambda: "".join(dice.choices("abcdefghijklmnoprstuvwy", k=dice.randint(2, 9)))
    kind = dice.choice([0, 1, 2, 3, None, None])
    if kind == 0:
        name = dice.choice([word(), f"{word()}.{word()}", f"{word().title()}.{number(2)}", f"{word()}_{number(1)}"])
        host = dice.choice([word(), f"{word()}{number(1)}.{word()}", f"{word()}-{word()}"])
        return kind, name + dice.choice(["@", "@", " @ ", "@ "]) + host + "." + dice.choice(["com", "org", "de", "co.uk"])
    if kind == 1:
        return kind, ".".join(str(dice.randint(0, 255)) for _ in range(4))
    if kind == 2:
        return kind, dice.choice(["", "", " ", "-"]).join(number(4) for _ in range(4))
    if kind == 3:
        code = dice.choice([f"+{number(dice.randint(1, 2))} ", f"00{number(2)} ", ""])
        return kind, code + dice.choice([f"({number(3)}) {number(3)}-{number(4)}", f"{number(3)}-{number(3)}-{number(4)}", f"0{number(3)} {number(7)}"])
    return kind, dice.choice([
        number(dice.randint(1, 7)), f"{number(1)}.{number(1)}", f"v{number(1)}.{number(2)}.{number(1)}", f"{number(1)}.",
        f"20{number(2)}-{number(2)}-{number(2)}", f"{number(2)}:{number(2)}", f"{number(2)},{number(3)}.{number(2)}",
        '"' + "".join(dice.choices("0123456789abcdef", k=40)) + '"', "".join(dice.choices("0123456789ABCDEF", k=32)), f"@{word()}",
    ])


def labelled_windows(snippets: list[str], count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of snippets with made-up items inside: character classes and tags, both (WINDOW, count)."""
    dice = random.Random(seed)
    seen, tags = np.zeros((2, count, WINDOW), np.uint8)
    snippets = [re.sub("[0-9@]", "", s) for s in snippets] or [""]
    for i in range(count):
        text, marks = "", []
        while len(text) < 2 * WINDOW:
            plain = dice.choice(snippets)
            start = dice.randrange(len(plain) + 1)
            text += plain[start : start + dice.randint(1, WINDOW)] + dice.choice([" ", " ", " ", "\n", ": "])
            kind, item = made_up_item(dice)
            if kind is not None:
                marks.append((kind, len(text), len(text) + len(item)))
            text += item + dice.choice([" ", " ", " ", ". ", ", ", "\n", "### ", "!! "])
        row = np.zeros(len(text), np.uint8)
        for kind, start, end in marks:
            row[start:end] = kind + 1
        first = dice.randint(0, WINDOW)
        kept = WINDOW if dice.random() < 0.9 else dice.randint(8, WINDOW)
        seen[i, :kept], tags[i, :kept] = letters(text)[first : first + kept], row[first : first + kept]
    return seen.T, tags.T


def trained_tagger(snippets: list[str], steps: int = 360) -> Tagger:
    return train(*labelled_windows(snippets, EXAMPLES, seed=1), classes=len(_classes), kinds=len(KINDS) + 1, steps=steps)


def corpus_snippets(docs: DataFrame, text: str = "text") -> list[str]:
    """At most ``SNIPPETS`` pieces of 2 * WINDOW characters, of different texts and from places drawn by their hashes."""
    key = F.xxhash64(F.col(text))
    share = min(1, 4 * SNIPPETS / max(1, docs.count()))
    place = F.pmod(key, F.greatest(F.char_length(text) - 2 * WINDOW, F.lit(1))).cast("int") + 1
    rows = docs.filter((F.length(text) > 0) & (F.pmod(F.shiftright(key, 8), F.lit(1 << 40)) < int(share * (1 << 40))))
    pieces = rows.select(key.alias("key"), F.substring(text, place, F.lit(2 * WINDOW)).alias("piece")).dropDuplicates(["key"])
    return [r.piece for r in pieces.orderBy("key").limit(SNIPPETS).collect()]


def tagged_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of equal tags in each window: window, kind, start and end."""
    flat = np.pad(tags.T, ((0, 0), (1, 1))).ravel().astype(np.int8)
    edges = np.flatnonzero(np.diff(flat)) + 1
    starts = edges[flat[edges] > 0]
    ends = edges[np.searchsorted(edges, starts, "right")]
    width = len(tags) + 2
    return starts // width, flat[starts] - 1, starts % width - 1, ends - starts // width * width - 1


def reconciled(text: str, fixed: list[tuple[int, int, int]], found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans to add to the fixed ones: joined over windows, apart from each other, with the most votes in all."""
    joined: list[list[int]] = []
    for kind, start, end in sorted(found):
        if joined and joined[-1][0] == kind and start <= joined[-1][2]:
            joined[-1][2] = max(end, joined[-1][2])
            joined[-1][3] += end - start
        else:
            joined.append([kind, start, end, end - start])
    taken = sorted((s, e) for _, s, e in fixed)
    reach = np.maximum.accumulate([e for _, e in taken]) if taken else []
    options = []
    for kind, start, end, votes in joined:
        piece = text[start:end]
        start, end = start + len(piece) - len(piece.lstrip()), end - len(piece) + len(piece.rstrip())
        before = bisect_right(taken, (end - 1, len(text) + 1))
        cuts_word = text[max(0, start - 1) : start + 1].isalnum() * start or text[end - 1 : end + 1].isalnum() * (end < len(text))
        if end - start >= LEAST_LENGTH and HINT.search(text, start, end) and not cuts_word and not (before and reach[before - 1] > start):
            options.append((end, start, kind, votes))
    options.sort()
    ends, best = [o[0] for o in options], [(0, None, 0)]
    for i, (end, start, kind, votes) in enumerate(options):
        with_it = bisect_right(ends, start, 0, i)
        best.append(max((best[i][0], None, i), (best[with_it][0] + votes, i, with_it), key=lambda b: b[0]))
    chosen, i = [], len(options)
    while i:
        _, taken_option, before = best[i]
        if taken_option is not None:
            end, start, kind, _ = options[taken_option]
            chosen.append((kind, start, end))
        i = before
    return chosen


def _windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Windows with a hint: the text and the start of each, and their letters; up to TOGETHER at a time."""
    half, waiting, size = WINDOW // 2, [], 0
    for i, text in enumerate(texts):
        if not HINT.search(text):
            continue
        own = np.pad(letters(text), (0, WINDOW))
        hints = np.flatnonzero((own == ord("0")) | (own == ord("@"))) // half
        places = np.unique(np.r_[hints, np.maximum(hints - 1, 0)]) * half
        for first in range(0, len(places), TOGETHER):
            some = places[first : first + TOGETHER]
            waiting.append((np.full(len(some), i), some, own[some[:, None] + np.arange(WINDOW)]))
            size += len(some)
            if size >= TOGETHER:
                yield tuple(map(np.concatenate, zip(*waiting)))
                waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def personal_data(texts: list[str], tagger: Tagger) -> list[list[dict]]:
    """The spans of each text, by kind and start."""
    fixed = [pattern_spans(t) if HINT.search(t) else [] for t in texts]
    found: dict[int, list] = {}
    for owners, places, seen in _windows(texts):
        window, kind, start, end = tagged_spans(decode(tagger, seen.T))
        for owner, *span in zip(owners[window].tolist(), kind.tolist(), (places[window] + start).tolist(), (places[window] + end).tolist()):
            found.setdefault(owner, []).append(tuple(span))
    out = []
    for i, text in enumerate(texts):
        spans = [(*s, False) for s in fixed[i]] + [(*s, True) for s in reconciled(text, fixed[i], found.get(i, []))]
        out.append([{"kind": KINDS[k], "start": s, "end": e, "learned": new} for k, s, e, new in sorted(spans)])
    return out


def find_personal_data(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """``text``, all other columns in the struct ``row``, and ``spans`` (kind, start, end, learned).

    Places are code points, the end exclusive. Spans go by kind, as in ``KINDS``,
    then by start. Those of the exact patterns have ``learned`` false and stay
    as they are; learned ones never overlap any other. Null and empty texts have
    no spans, and repeated rows are each judged alike.
    """
    packed = packed_rows(docs, text)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.record_batch({"text": batch["text"], "row": batch["row"], "spans": pa.array(personal_data(texts, tagger), kinds)})

    return packed.mapInArrow(find, T.StructType([*packed.schema, *T.StructType.fromDDL(SPANS)]))


def span_digests(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Per document the number of pattern matches of each kind, a digest of their places, and all spans."""
    found = find_personal_data(docs.select("doc_id", "text"), tagger)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    exact = F.filter("spans", lambda s: ~s.learned)
    count = lambda kind: F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(exact), 256).alias("base_sha256"), listed("spans").alias("spans"),
    )


def document_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """``span_digests`` of the documents of a data folder, with a tagger trained on them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return span_digests(docs, trained_tagger(corpus_snippets(docs)))
