"""Score documents by the difference of two language models' losses.

One model is fitted to trusted documents, the other to all of them. Both predict
the next word from up to ``ORDER - 1`` others and back off to fewer, down to the
share of the word in all documents, which is their shared vocabulary. Counts of all
documents are scaled to the size of the trusted ones, so that smoothing weighs alike
and only what the models were fitted to sets them apart. A document's
own words are taken out of both models before they score it: otherwise the score
would tell which documents were trusted, not which are like them. The score is the
mean, over the words, of the first loss less the second: low for text like the
trusted documents, high for text that only the rest holds.

Sequences are counted over the whole corpus in two rounds. The longest ones go
out in the second, and only where both shorter ones within them also occur in
another part of the corpus: the others cannot occur there.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import Words, chunk_words, range_hashes, text_chunks
from footfall.llm.exchange import SENT, answered, packed_rows, part_count, read_answers, sent_table, text_bytes, with_rows
from footfall.session import table_path

ORDER = 3
#: How many words the prediction from a shorter context counts for.
SMOOTHING = 8.0
TAG = np.uint64(1)
COUNTS = np.dtype([("every", "u8"), ("trusted", "u8")])


def hash_mask(text_bytes: int) -> np.uint64:
    """The leading bits of a hash that tell sequences apart.

    There are fewer than two sequences a byte of text; with 20 bits more than it takes to
    number them, one in a million shares its hash with another.
    """
    return np.uint64(-1 << max(1, 64 - 21 - text_bytes.bit_length()) & (1 << 64) - 1)


def sequences(words: Words, mask: np.uint64) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length from 0 to ``ORDER``: the words that end a sequence so long in their text, and its hash.

    The sequence without words comes once for each word.
    """
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], np.diff(words.bounds))
    ends = [np.flatnonzero(place >= size) for size in range(ORDER)]
    longer = [(last, range_hashes(words.hashes, last - size, last + 1) & mask) for size, last in enumerate(ends)]
    return [(ends[0], np.zeros(len(place), np.uint64)), *longer]


def counted(found: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with two counts in one number: all in the low half, trusted ones in the high half."""
    keys, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
    for own, good in found:
        for some, unit in ((own, 1), (own[good], 1 << 32)):
            some = np.sort(some)
            first = np.flatnonzero(np.r_[True, some[1:] != some[:-1]][: len(some)])
            keys.append(some[first])
            counts.append(np.diff(np.r_[first, len(some)]).astype(np.uint64) * np.uint64(unit))
    every, numbers = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every)
    every = every[order]
    first = np.flatnonzero(np.r_[True, every[1:] != every[:-1]][: len(every)])
    return every[first], np.add.reduceat(numbers[order], first) if len(first) else numbers


def both_counts(numbers: np.ndarray) -> np.ndarray:
    """The count in all text as the real part, that in trusted text as the imaginary one."""
    return (numbers & np.uint64(0xFFFFFFFF)) + 1j * (numbers >> np.uint64(32))


def counts_elsewhere(keys: np.ndarray) -> np.ndarray:
    """For each received key, its counts in all parts but the one that sent it."""
    _, place = np.unique(keys[0], return_inverse=True)
    own, found = both_counts(keys[1]), np.empty(len(place), COUNTS)
    found["every"] = np.bincount(place, own.real)[place] - own.real
    found["trusted"] = np.bincount(place, own.imag)[place] - own.imag
    return found


class Texts(NamedTuple):
    """A chunk's texts: their words' bounds, which words are trusted, and the sequences of each length."""

    sizes: np.ndarray
    bounds: np.ndarray
    good: np.ndarray
    found: list[tuple[np.ndarray, np.ndarray]]


def part_texts(table: pa.Table, side: pa.Table, mask: np.uint64) -> list[Texts]:
    """All chunks of a part, whose size bounds what they take."""
    chosen = pc.is_in(table["id"], value_set=side["id"].combine_chunks().drop_null()).to_numpy()
    texts = []
    for chunk in text_chunks(table["text"].combine_chunks()):
        words = chunk_words(chunk)
        good = np.repeat(chosen[chunk.first : chunk.first + len(chunk.offsets) - 1], np.diff(words.bounds))
        texts.append(Texts(np.diff(chunk.offsets), words.bounds, good, sequences(words, mask)))
    return texts


def short_counts(texts: list[Texts]) -> tuple[np.ndarray, np.ndarray]:
    """Counts, within a part, of all sequences but the longest."""
    return counted((own, x.good[last]) for x in texts for last, own in x.found[:-1])


def long_counts(texts: list[Texts], known: np.ndarray, elsewhere: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts, within a part, of the longest sequences.

    The last bit of their hashes is set, here and in ``texts``, where both shorter ones within occur in another part.
    """
    again = elsewhere.real > 0
    for x in texts:
        (ends, pairs), (last, own) = x.found[-2:]
        order = np.argsort(pairs)
        shared = np.zeros(len(x.good), bool)
        shared[ends[order]] = again[np.searchsorted(known, pairs[order])]
        x.found[-1] = last, own & ~TAG | (shared[last] & shared[last - 1]).astype(np.uint64)
    return counted((x.found[-1][1], x.good[x.found[-1][0]]) for x in texts)


def total_and_others(keys: np.ndarray, owners: np.ndarray, good: np.ndarray, known: np.ndarray, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each sequence, its counts in the corpus, and the same without its own text."""
    # Owners ascend, so a stable sort puts the equal sequences of one text side by side.
    order = np.argsort(keys, kind="stable")
    own, text = keys[order], owners[order]
    first = np.flatnonzero(np.r_[True, (own[1:] != own[:-1]) | (text[1:] != text[:-1])][: len(own)])
    n = np.diff(np.r_[first, len(own)])
    found = totals[np.searchsorted(known, own[first])]
    both = np.empty((2, len(keys)), complex)
    both[:, order] = np.repeat([found, found - n * (1 + 1j * good[order[first]])], n, axis=1)
    return both[0], both[1]


def loss_differences(x: Texts, short: tuple[np.ndarray, np.ndarray], long: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For each word, the loss of the trusted model less that of the other, both without the word's own text.

    ``short`` and ``long`` hold the sorted hashes of sequences and their counts in the corpus.
    """
    if not len(x.good):
        return np.zeros(0)
    n_words = np.diff(x.bounds)
    owners = np.repeat(np.arange(len(n_words)), n_words)
    every = short[1][0]
    others = every - n_words[owners] * (1 + 1j * x.good)
    found = [total_and_others(own, owners[last], x.good[last], *(long if own is x.found[-1][1] else short)) for last, own in x.found[1:]]
    share, size = found[0][0].real / every.real, others.imag
    logs = []
    for part, weight in ((np.real, size / np.maximum(others.real, 1)), (np.imag, np.ones(len(size)))):
        before = part(found[0][1]) * weight
        chance = (before + SMOOTHING * share) / (size + SMOOTHING)
        for (last, _), (_, counts) in zip(x.found[2:], found[1:]):
            here = part(counts) * weight[last]
            chance[last] = (here + SMOOTHING * chance[last]) / (before[last - 1] + SMOOTHING)
            before = np.zeros(len(chance))
            before[last] = here
        logs.append(np.log(chance))
    return logs[0] - logs[1]


def round_answers(side: pa.Table, number: int) -> np.ndarray:
    found = read_answers(side.filter(pc.equal(side["round"], number)), COUNTS)
    return found["every"] + 1j * found["trusted"]


def score_documents(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns), ``text``, ``n_bytes`` and ``loss_difference``.

    ``trusted`` holds the ids of trusted documents in its column ``doc_id``.
    Words are what ASCII white space separates. A text without words, or a null
    one, has no loss difference. Where no other document is trusted, there is
    nothing to compare with and the difference is 0. Repeated rows are documents
    of their own.
    """
    size = text_bytes(docs, text)
    parts, mask = part_count(size), hash_mask(size)
    packed = packed_rows(docs, text).withColumn("id", F.col(f"row.{doc_id}").cast("long"))
    # Only rows without an id are dealt by their text: the others must meet their labels.
    packed = packed.withColumn("part", F.pmod(F.coalesce(F.xxhash64(F.when(F.col("id").isNotNull(), F.col("id")), F.when(F.col("id").isNull(), F.col("text"))), F.lit(0)), F.lit(parts)).cast("int"))
    labels = trusted.select(F.col(doc_id).cast("long").alias("id")).filter("id is not null").distinct()
    labels = labels.select("id", F.pmod(F.xxhash64("id", F.lit(None).cast("string")), F.lit(parts)).cast("int").alias("part"))

    def sent(table: pa.Table, side: pa.Table, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        return sent_table((table if len(table) else side)["part"][0].as_py(), parts, keys, counts)

    def send_short(table: pa.Table, side: pa.Table) -> pa.Table:
        return sent(table, side, *short_counts(part_texts(table, side, mask)))

    def send_long(table: pa.Table, side: pa.Table) -> pa.Table:
        texts = part_texts(table, side, mask)
        keys, counts = long_counts(texts, short_counts(texts)[0], round_answers(side, 1))
        asked = keys & TAG > 0
        return sent(table, side, keys[asked], counts[asked])

    def settle(table: pa.Table, side: pa.Table) -> pa.Table:
        texts, elsewhere = part_texts(table, side, mask), round_answers(side, 1)
        known, counts = short_counts(texts)
        long_keys, long_own = long_counts(texts, known, elsewhere)
        long_totals = both_counts(long_own)
        long_totals[long_keys & TAG > 0] += round_answers(side, 2)
        short, long = (known, both_counts(counts) + elsewhere), (long_keys, long_totals)
        sizes, n_words, sums = ([np.zeros(0, kind)] for kind in (int, int, float))
        for x in texts:
            total = np.r_[0, np.cumsum(loss_differences(x, short, long))]
            sizes.append(x.sizes)
            n_words.append(np.diff(x.bounds))
            sums.append(total[x.bounds[1:]] - total[x.bounds[:-1]])
        sizes, n_words, sums = map(np.concatenate, (sizes, n_words, sums))
        mean = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        return pa.table({"row": table["row"], "text": table["text"], "n_bytes": sizes, "loss_difference": mean})

    def asked(side: DataFrame, send) -> DataFrame:
        return packed.groupBy("part").cogroup(side.groupBy("part")).applyInArrow(send, SENT)

    # Each piece is dealt on its own, so that the last step reads the first answers again instead of working them out.
    side = labels.select("part", "id", *[F.lit(None).cast(kind).alias(name) for name, kind in (("bucket", "int"), ("answers", "binary"), ("round", "int"))])
    side = side.repartition("part")
    for number, send in enumerate((send_short, send_long), 1):
        answers = answered(asked(side, send), 2, counts_elsewhere)
        answers = answers.select("part", F.lit(None).cast("long").alias("id"), "bucket", "answers", F.lit(number).alias("round"))
        side = side.union(answers.repartition("part"))
    return packed.groupBy("part").cogroup(side.groupBy("part")).applyInArrow(settle, with_rows(packed, "text string, n_bytes long, loss_difference double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much worse a model of good documents predicts it than a model of all documents."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    good = spark.read.parquet(table_path(data_dir, "labels")).filter("quality = 1")
    return score_documents(docs, good).select("row.doc_id", "n_bytes", "loss_difference")
