"""Remove every byte passage of a given length that the corpus holds more than once.

Passages of a given number of words can go as well; they are searched in the
same way, with words in place of bytes, and in the same rounds.

Works on sampled suffixes. In each stretch of text one *anchor* is picked by
content (the least hash of ``SAMPLE`` bytes), so that equal stretches pick equal
anchors wherever they lie. All passages with one anchor form a *run*, which has
two names: its anchor's and that of its whole text. The names of all documents
are sorted and neighbours compared, in two rounds:

1. Runs whose whole text occurs again are repeated from end to end. Where runs
   of different texts share an anchor, one run of each text goes on.
2. Every passage in those runs gets a name of its own and is compared alike.

A passage without a second occurrence of its anchor can have none itself, so
the rounds miss nothing, and only a few hundredths of all positions are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import anchors, byte_symbols, chunk_words, range_hashes, text_chunks, window_hashes, window_owners
from footfall.llm.exchange import (
    SENT, answered, occurs_again, packed_rows, part_count, read_answers, sent_table, text_bytes, with_rows,
)
from footfall.session import table_path

RESULT = "n_bytes long, n_removed long, n_spans long, n_in_word_passages long, kept "
AGAIN, GOES_ON = 1, 2


class View(NamedTuple):
    """A chunk as symbols, its bytes or its words; passages are ``length`` symbols long.

    Text i owns symbols ``bounds[i]`` to ``bounds[i + 1]``; each symbol has a range of bytes.
    """

    length: int
    symbols: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Runs(NamedTuple):
    """Runs of a part, and its distinct run texts in the order in which they are sent."""

    view: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    anchor_names: np.ndarray
    text_names: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def views(texts: pa.Array, length: int, words: int | None) -> Iterator[View]:
    """Every chunk as bytes and, where passages of ``words`` words are wanted, as words."""
    for chunk in text_chunks(texts):
        places = np.arange(len(chunk.data) + 1)
        yield View(length, byte_symbols(chunk.data), chunk.offsets, places[:-1], places[1:])
        if words:
            found = chunk_words(chunk)
            yield View(words, found.hashes, found.bounds, found.starts, found.ends)


def find_runs(texts: pa.Array, length: int, words: int | None) -> Runs:
    """Passages start at ``starts`` to ``ends`` - 1 of a run, each as long as its view says."""
    found = []
    for number, view in enumerate(views(texts, length, words)):
        places, owners = window_owners(view.bounds, view.length)
        if not len(places):
            continue
        sample = max(1, view.length // 2)
        names = window_hashes(view.symbols, sample)
        picked = anchors(names, view.length - sample + 1)[places]
        new = np.flatnonzero(np.r_[True, (picked[1:] != picked[:-1]) | (owners[1:] != owners[:-1])])
        starts, ends = places[new], places[np.r_[new[1:], len(places)] - 1] + 1
        found.append((np.full(len(new), number), starts, ends, names[picked[new]], range_hashes(view.symbols, starts, ends - 1 + view.length)))
    view, starts, ends, own, whole = map(np.concatenate, zip(*found)) if found else (np.zeros(0, t) for t in (int, int, int, "u8", "u8"))
    text_names, firsts, text, counts = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(own[firsts], kind="stable")
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    return Runs(view, starts, ends, place[text], own[firsts][order], text_names[order], firsts[order], counts[order])


def passage_names(texts: pa.Array, runs: Runs, chosen: np.ndarray, length: int, words: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name, view and start of every passage in the chosen runs, view by view."""
    out = [(np.zeros(0, "u8"), np.zeros(0, int), np.zeros(0, int))]
    for number, view in enumerate(views(texts, length, words)):
        own = chosen[runs.view[chosen] == number]
        if len(own):
            sizes = runs.ends[own] - runs.starts[own]
            starts = np.repeat(runs.starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            out.append((range_hashes(view.symbols, starts, starts + view.length), np.full(len(starts), number), starts))
    return tuple(map(np.concatenate, zip(*out)))


def drop_repeated_passages(docs: DataFrame, length: int = 400, as_text: bool = False, text: str = "text", words: int | None = None, cut_words: bool = True) -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns), ``n_bytes``, ``n_removed``, ``n_spans``, ``n_in_word_passages`` and ``kept``.

    A byte goes when it lies in a ``length``-byte passage that also starts
    anywhere else in the corpus, in the same text included; passages are judged
    on the input and may overlap. With ``words``, so do passages of so many
    neighbouring words, however short, and the white space between them; words
    are what ASCII white space separates. ``n_in_word_passages`` counts the bytes
    in these; without ``cut_words`` they are counted but stay. ``kept`` is binary, since a passage may end
    inside a character; with ``as_text`` it is a string without such characters.
    Null texts count as empty; shorter texts stay whole. Repeated rows are
    texts of their own, so they lose what they share.
    """
    parts = part_count(text_bytes(docs, text))
    packed = packed_rows(docs, text)
    packed = packed.select(F.pmod(F.xxhash64("text", "row"), F.lit(parts)).cast("int").alias("part"), "text", "row")

    def send_runs(table: pa.Table) -> pa.Table:
        runs = find_runs(table["text"].combine_chunks(), length, words)
        # The last bit of a text's name tells whether the part holds it more than once.
        names = runs.text_names & ~np.uint64(1) | (runs.counts > 1).astype(np.uint64)
        return sent_table(table["part"][0].as_py(), parts, runs.anchor_names, names)

    def judge_runs(keys: np.ndarray) -> np.ndarray:
        own, whole = keys[0], keys[1] >> np.uint64(1)
        order = np.lexsort((whole, own))
        new_anchor = np.r_[True, own[order][1:] != own[order][:-1]]
        new_text = new_anchor | np.r_[True, whole[order][1:] != whole[order][:-1]]
        texts = np.add.reduceat(new_text, np.flatnonzero(new_anchor), dtype=int)
        answers = np.empty(len(order), np.uint8)
        answers[order] = np.where(new_text & (texts[np.cumsum(new_anchor) - 1] > 1), GOES_ON, 0)
        group = np.cumsum(new_text) - 1
        copies = np.add.reduceat(1 + (keys[1][order] & np.uint64(1)).astype(int), np.flatnonzero(new_text))
        answers[order] |= np.where(copies[group] > 1, AGAIN, 0).astype(np.uint8)
        return answers

    def send_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        runs = find_runs(texts, length, words)
        names, _, _ = passage_names(texts, runs, runs.firsts[read_answers(answers) & GOES_ON > 0], length, words)
        names, counts = np.unique(names, return_counts=True)
        return sent_table(table["part"][0].as_py(), parts, names & ~np.uint64(1) | (counts > 1).astype(np.uint64))

    def judge_passages(keys: np.ndarray) -> np.ndarray:
        return occurs_again(keys[0] >> np.uint64(1)) | (keys[0] & np.uint64(1) > 0)

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        runs = find_runs(texts, length, words)
        round_two = pa.compute.equal(answers["round"], 2)
        first, second = (read_answers(answers.filter(x)) for x in (pa.compute.invert(round_two), round_two))
        again = first[runs.text] & AGAIN > 0
        names, owners, starts = passage_names(texts, runs, runs.firsts[first & GOES_ON > 0], length, words)
        _, place = np.unique(names, return_inverse=True)
        found = second[place] > 0
        out, numbered = [], enumerate(views(texts, length, words))
        for chunk in text_chunks(texts):
            changes = np.zeros((2, len(chunk.data) + 1), int)
            for change, (number, view) in zip(changes, islice(numbered, 2 if words else 1)):
                whole = again & (runs.view == number)
                one = starts[found & (owners == number)]
                for begin, end in ((runs.starts[whole], runs.ends[whole] - 1 + view.length), (one, one + view.length)):
                    np.add.at(change, view.starts[begin], 1)
                    np.add.at(change, view.ends[end - 1], -1)
            gone, in_words = np.cumsum(changes[:, :-1], axis=1) > 0
            if cut_words:
                gone |= in_words
            for a, b in zip(chunk.offsets[:-1], chunk.offsets[1:]):
                lost = gone[a:b]
                spans = np.count_nonzero(lost[1:] & ~lost[:-1]) + int(b > a and lost[0])
                own = chunk.data[a:b]
                if as_text:
                    edges = np.flatnonzero(np.diff(np.r_[True, lost, True]))
                    rest = "".join([own[i:j].tobytes().decode(errors="ignore") for i, j in edges.reshape(-1, 2)])
                else:
                    rest = own[~lost].tobytes()
                out.append((int(b - a), int(np.count_nonzero(lost)), int(spans), int(np.count_nonzero(in_words[a:b])), rest))
        n_bytes, n_removed, n_spans, n_in_word_passages, kept = zip(*out)
        return pa.table({"row": table["row"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "n_in_word_passages": n_in_word_passages, "kept": pa.array(kept, pa.string() if as_text else pa.binary())})

    runs = answered(packed.groupBy("part").applyInArrow(send_runs, SENT), 2, judge_runs)
    passages = answered(packed.groupBy("part").cogroup(runs.groupBy("part")).applyInArrow(send_passages, SENT), 1, judge_passages)
    both = runs.withColumn("round", F.lit(1)).unionByName(passages.withColumn("round", F.lit(2)))
    return packed.groupBy("part").cogroup(both.groupBy("part")).applyInArrow(settle, with_rows(packed, RESULT + ("string" if as_text else "binary")))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes lie in passages of 400 bytes that occur again, and a digest of the rest.

    ``n_in_word_passages`` counts the bytes in passages of over 50 words that occur
    again, most of which are shorter than 400 bytes; it cuts nothing.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_repeated_passages(docs, words=51, cut_words=False).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2(F.col("kept"), 256).alias("kept_sha256"), "n_in_word_passages"
    )
