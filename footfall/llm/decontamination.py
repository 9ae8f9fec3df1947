"""Find passages of benchmark items in documents by Wu-Manber search over words.

Test strings are the runs of ``window`` words of each item (a shorter item is
one string). Search works on word hashes: the last two words under a cursor
tell how far it may jump without missing a string; where they end one, a hash
of the whole run picks the string, and the words themselves confirm it. Many
cursors advance at once, each over its own stretch of text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import Chunk, Words, chunk_words, covered, mixed, range_hashes, text_chunks, window_owners
from footfall.llm.exchange import packed_rows, with_rows
from footfall.session import table_path

STRETCH = 256
BLOCK_BYTES = 16 << 20

#: Separators are the ASCII characters other than digits and letters; A to Z become a to z.
SEPARATORS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def lower_words(column: pa.Array) -> Iterator[tuple[Chunk, Words]]:
    for chunk in text_chunks(column):
        chunk = chunk._replace(data=LOWER[chunk.data])
        yield chunk, chunk_words(chunk, SEPARATORS)


def spelled(chunk: Chunk, words: Words, first: int, last: int) -> bytes:
    """The words themselves, with one space between."""
    return b" ".join([chunk.data[a:b].tobytes() for a, b in zip(words.starts[first:last], words.ends[first:last])])


class Items(NamedTuple):
    """The words of all items, each with a space behind it in ``text``.

    Word i begins at ``places[i]``; item i owns words ``bounds[i]`` to ``bounds[i + 1]``.
    """

    ids: list[str]
    text: bytes
    places: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def read_items(items: pa.Table) -> Items:
    texts, hashes, lengths, counts = [], [np.zeros(0, np.uint64)], [[0]], [[0]]
    for chunk, words in lower_words(items["text"].combine_chunks()):
        texts += [spelled(chunk, words, 0, len(words.starts)), b" "] if len(words.starts) else []
        hashes.append(words.hashes)
        lengths.append(words.ends - words.starts + 1)
        counts.append(np.diff(words.bounds))
    places, bounds = (np.cumsum(np.concatenate(x), dtype=np.int64) for x in (lengths, counts))
    return Items(items["id"].to_pylist(), b"".join(texts), places, np.concatenate(hashes), bounds)


class Patterns:
    """Test strings of one length in words, with their shift table and hash buckets.

    The strings are runs of words of those items that ``own`` marks. A string is
    kept as its hash, its first word and its item; its text stays with the items.
    """

    def __init__(self, items: Items, size: int, own: np.ndarray):
        self.items, self.size, self.block = items, size, min(2, size)
        firsts, owners = window_owners(items.bounds, size)
        firsts, owners = firsts[own[owners]], owners[own[owners]]
        runs = range_hashes(items.hashes, firsts, firsts + size)
        order = np.argsort(runs)
        self.runs, self.firsts, self.owners = runs[order], firsts[order].astype(np.int32), owners[order].astype(np.int32)
        # A block jumps to the end of the nearest string around it: its own end, but for the item's first words.
        starts, owners = window_owners(items.bounds, self.block)
        starts, owners = starts[own[owners]], owners[own[owners]]
        jumps = np.maximum(size - self.block - (starts - items.bounds[owners]), 0)
        blocks = self.blocks(items.hashes)[starts]
        order = np.lexsort((jumps, blocks))
        self.known, first = np.unique(blocks[order], return_index=True)
        self.jumps = jumps[order][first].astype(np.int32)

    def blocks(self, hashes: np.ndarray) -> np.ndarray:
        """A hash of the last words of every position's block."""
        return hashes if self.block == 1 else mixed(hashes[:-1] * np.uint64(3) + hashes[1:])

    def candidates(self, words: Words) -> np.ndarray:
        """Starts of runs, each in one text, that end with the last words of a test string."""
        firsts, lasts = words.bounds[:-1] + self.size - 1, words.bounds[1:]
        counts = np.maximum(-(-(lasts - firsts) // STRETCH), 0)
        text = np.repeat(np.arange(len(counts)), counts)
        at = firsts[text] + (np.arange(len(text)) - (np.cumsum(counts) - counts)[text]) * STRETCH
        stop = np.minimum(at + STRETCH, lasts[text])
        blocks, ends = self.blocks(words.hashes), []
        while len(at):
            seen = blocks[at - self.block + 1]
            place = np.minimum(np.searchsorted(self.known, seen), len(self.known) - 1)
            jump = np.where(self.known[place] == seen, self.jumps[place], self.size - self.block + 1)
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.concatenate(ends or [np.zeros(0, int)]) - self.size + 1

    def search(self, chunk: Chunk, words: Words) -> Iterator[tuple[int, set[str]]]:
        """Each start of a test string, with the ids of its items."""
        starts, met = self.candidates(words), {}
        hashes = range_hashes(words.hashes, starts, starts + self.size)
        first, last = np.searchsorted(self.runs, hashes), np.searchsorted(self.runs, hashes, "right")
        for i in np.flatnonzero(first < last).tolist():
            own = spelled(chunk, words, starts[i], starts[i] + self.size)
            if own not in met:
                met[own] = {self.items.ids[self.owners[j]] for j in range(first[i], last[i]) if self.spelled(j) == own}
            if met[own]:
                yield int(starts[i]), met[own]

    def spelled(self, string: int) -> bytes:
        first = self.firsts[string]
        return self.items.text[self.items.places[first] : self.items.places[first + self.size] - 1]


def patterns_of(items: pa.Table, window: int) -> list[Patterns]:
    """Every run of ``window`` words of the items (id, text), by length; a shorter item is one run."""
    read = read_items(items)
    sizes = np.minimum(np.diff(read.bounds), window)
    return [Patterns(read, size, sizes == size) for size in np.unique(sizes[sizes > 0]).tolist()]


def search_with(patterns: Callable[[], list[Patterns]]) -> Callable:
    """Adds what a block of test strings hits to ``hits`` (a byte per word) and ``items``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = patterns()
        for batch in batches:
            hits, items = [], []
            known_hits, known_items = batch["hits"], batch["items"]
            for chunk, words in lower_words(batch["text"]):
                gone, found = np.zeros(len(words.starts), bool), [set() for _ in chunk.offsets[1:]]
                for kind in kinds:
                    starts = []
                    for start, ids in kind.search(chunk, words):
                        starts.append(start)
                        found[np.searchsorted(words.bounds, start, "right") - 1] |= ids
                    gone |= covered(np.array(starts, int), kind.size, len(gone))
                for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    before = known_hits[chunk.first + i].as_py()
                    hits.append((gone[a:b] | np.frombuffer(before, bool) if before else gone[a:b]).tobytes())
                    items.append(sorted(found[i].union(known_items[chunk.first + i].as_py() or [])))
            counts = pa.array([x.count(1) for x in hits], pa.int64())
            yield pa.record_batch({"row": batch["row"], "text": batch["text"], "hits": pa.array(hits, pa.binary()), "n_hit": counts, "items": pa.array(items, pa.list_(pa.string()))})

    return search


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns), ``text``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.

    A document word is hit when it lies in an occurrence of a test string;
    ``items`` has the ids of the items so found, as strings in order. A document
    is contaminated when at least a twentieth of its words are hit. Null texts
    have no words; items without words match nothing; a null item id reads as
    an empty string. Items pass through the driver in blocks of bounded size.
    """
    context = docs.sparkSession.sparkContext
    listed = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    size = listed.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_BYTES))
    found = packed_rows(docs, text).select("row", "text", F.lit(None).cast("binary").alias("hits"), F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("array<string>").alias("items"))
    schema = with_rows(found, "text string, hits binary, n_hit long, items array<string>")
    for i in range(blocks):
        block = listed if blocks == 1 else listed.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i)
        strings = context.broadcast(patterns_of(block.toArrow(), window))
        found = found.mapInArrow(search_with(lambda strings=strings: strings.value), schema)
    contaminated = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return found.select("row", "text", F.octet_length("hits").cast("long").alias("n_words"), "n_hit", "items", contaminated.alias("contaminated"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in passages of benchmark items, and which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
