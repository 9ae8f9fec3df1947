"""Encode texts with a public word-level BPE vocabulary, and decode the ids.

A vocabulary file in the JSON form of the tokenizers library names the merges;
texts are put in NFC and lower case, split by the file's pattern, and white
space is dropped. Each word is merged on a contiguous array of part boundaries
and the ranks of adjacent pairs; words met before come from a bounded memory.
"""

from __future__ import annotations

import heapq
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.exchange import packed_rows, with_rows
from footfall.session import table_path

SHORT_WORD = 64
KNOWN_WORDS = 300_000
OUTPUT_BYTES = 2 << 20
NO_RANK = 1 << 60

#: Where Unicode 16 added letters and numbers, the last that the tokenizers library tells from symbols.
UNICODE_16 = (
    r"[\u1C89\u1C8A\uA7CB-\uA7CD\uA7DA-\uA7DC\U000105C0-\U000105F3\U00010D40-\U00010D85\U00010EC2-\U00010EC4"
    r"\U00011380-\U000113D3\U000116D0-\U000116E3\U00011BC0-\U00011BF9\U00013460-\U000143FA\U00016100-\U00016139"
    r"\U00016D40-\U00016D79\U00018CFF\U0001CCF0-\U0001CCF9\U0001E5D0-\U0001E5FA]"
)
#: Capitals of Unicode 16 and 17 and their lower-case forms.
NEWER_LOWER = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{c: c + 32 for c in range(0x10D50, 0x10D66)}, **{c: c + 27 for c in range(0x16EA0, 0x16EB9)},
}


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else the next from 256 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class WordEncoder(dict):
    """word -> (ids as little-endian 32-bit integers, tokens joined by spaces); forgets all when full."""

    def __init__(self, settings: dict):
        model = settings["model"]
        self.vocabulary = model["vocab"]
        self.tokens = {i: t for t, i in self.vocabulary.items()}
        characters, word_end = byte_characters(), model["end_of_word_suffix"] or ""
        self.inner = [self.vocabulary.get(c) for c in characters]
        self.last = [self.vocabulary.get(c + word_end) for c in characters]
        self.ranks = {(self.vocabulary[a], self.vocabulary[b]): rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [self.vocabulary[a + b] for a, b in model["merges"]]

    def __missing__(self, word: str) -> tuple[bytes, str]:
        plain = word.encode()
        ids = [self.inner[b] for b in plain]
        ids[-1] = self.last[plain[-1]]
        ids = self.merge_short(ids) if len(ids) <= SHORT_WORD else self.merge_long(ids)
        found = struct.pack(f"<{len(ids)}I", *ids), " ".join([self.tokens[i] for i in ids])
        if len(word) <= SHORT_WORD:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = found
        return found

    def merge_short(self, ids: list[int]) -> list[int]:
        """Scan for the least rank, the first of equals; delete that boundary; refresh its neighbours."""
        rank = self.ranks.get
        ranks = [rank(pair, NO_RANK) for pair in zip(ids, ids[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            ids[i] = self.merged[least]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NO_RANK)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NO_RANK)
        return ids

    def merge_long(self, ids: list[int]) -> list[int]:
        """The same order of merges, kept in a heap, so that time does not grow with the square of the length."""
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        waiting = [(self.ranks[a, b], i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (a, b) in self.ranks]
        heapq.heapify(waiting)
        while waiting:
            rank, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if ids[i] != a or j == len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(ids) and (ids[x], ids[y]) in self.ranks:
                    heapq.heappush(waiting, (self.ranks[ids[x], ids[y]], x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]


class Codec:
    def __init__(self, settings: dict):
        self.words = WordEncoder(settings)
        self.added = {t["content"]: (struct.pack("<I", t["id"]), t["content"]) for t in settings["added_tokens"]}
        self.added_pattern = regex.compile(f"({'|'.join(map(regex.escape, self.added))})") if self.added else None
        splits = [x["pattern"]["Regex"] for x in settings["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split"]
        self.pattern = regex.compile(splits[0])
        # Later letters and numbers than Python's tables hold; `regex` knows more of them than the library.
        newer = regex.findall(r"[\p{L}\p{N}]", "".join([chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) == "Cn"]))
        self.newer = frozenset(newer)
        self.symbols = dict.fromkeys(map(ord, regex.sub(UNICODE_16, "", "".join(newer))), "\ufffd")

    def split(self, text: str) -> list[str]:
        """The words of a text, in NFC and lower case."""
        # Sigma has one lower-case form here, wherever it stands in a word.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if plain.isascii() or self.newer.isdisjoint(plain):
            return self.pattern.findall(plain)
        plain = plain.translate(NEWER_LOWER)
        return [plain[m.start() : m.end()] for m in self.pattern.finditer(plain.translate(self.symbols))]

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids and the decoded text: the tokens, joined by spaces."""
        pieces = self.added_pattern.split(text) if self.added_pattern else [text]
        found = []
        for piece in pieces:
            if piece in self.added:
                found.append(self.added[piece])
            elif piece:
                found.extend(map(self.words.__getitem__, self.split(piece)))
        return b"".join([x[0] for x in found]), " ".join([x[1] for x in found])


@lru_cache(1)
def codec(settings: str) -> Codec:
    return Codec(json.loads(settings))


def encode_and_decode(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns), ``ids`` and ``decoded``.

    ``ids`` is binary, four little-endian bytes per token. ``vocabulary`` is a
    file that the driver can read; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Null and blank texts have no tokens.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        settings = docs.sparkSession.sparkContext.broadcast(file.read())
    packed = packed_rows(docs, text)
    schema = with_rows(packed, "ids binary, decoded string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(settings.value)
        for batch in batches:
            texts, first, ids, decoded, size = batch["text"], 0, [], [], 0
            for i in range(len(texts) + 1):
                if first < i and (i == len(texts) or size > OUTPUT_BYTES):
                    yield pa.record_batch({"row": batch["row"][first:i], "ids": pa.array(ids, pa.binary()), "decoded": pa.array(decoded, pa.string())})
                    first, ids, decoded, size = i, [], [], 0
                if i < len(texts):
                    one, plain = own.encode(texts[i].as_py() or "")
                    ids.append(one)
                    decoded.append(plain)
                    size += len(one) + len(plain)

    return packed.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its number of tokens and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_and_decode(docs).select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
