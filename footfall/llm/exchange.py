"""Ask all of a corpus about hashed passages, without a row per passage.

Documents are dealt into *parts* of a few megabytes of text. A part sends its
distinct keys, sorted and packed, to *buckets* of the key space; a bucket sees
the keys of every part and answers each with one small value, in the order sent. The
part then works its keys out again and reads the answers. A key that a third of
the corpus holds reaches its bucket once per part, so no key grows a task.

Parts and buckets both grow with the square root of the text until a part
holds ``MOST_PART_BYTES``, then in proportion to it, which bounds the memory of
every task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SENT = "part int, bucket int, keys binary"
ANSWERS = "part int, bucket int, answers binary"
CELL_BYTES = 64 << 10
MOST_PART_BYTES = 32 << 20


def part_count(text_bytes: int) -> int:
    """How many parts, and as many buckets, a corpus of this size gets."""
    return max(1, math.ceil(max(math.sqrt(text_bytes / CELL_BYTES), text_bytes / MOST_PART_BYTES)))


def text_bytes(docs: DataFrame, text: str) -> int:
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def packed_rows(docs: DataFrame, text: str) -> DataFrame:
    """The text, and all other columns in the struct ``row``, so that no name can clash."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    return docs.select(F.col(text).cast("string").alias("text"), F.struct(*others).alias("row"))


def with_rows(packed: DataFrame, added: str) -> T.StructType:
    """The schema of ``row`` followed by the columns that a DDL string names."""
    return T.StructType([packed.schema["row"], *T.StructType.fromDDL(added)])


def pack(columns: Iterable[np.ndarray]) -> bytes:
    """Columns, each byte plane by byte plane, which small or sorted values fill with equal bytes, then compressed."""
    raw = b"".join(np.ascontiguousarray(c).view(np.uint8).reshape(-1, c.itemsize).T.tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(data: bytes, columns: int, kind: type) -> np.ndarray:
    """An array of shape (columns, values)."""
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    planes = np.frombuffer(raw, np.uint8).reshape(columns, np.dtype(kind).itemsize, -1)
    return planes.transpose(0, 2, 1).copy().view(kind)[..., 0]


def pack_keys(columns: list[np.ndarray]) -> bytes:
    """Columns of 8-byte values; the first is sorted, so its steps are kept."""
    return pack([np.diff(columns[0], prepend=np.uint64(0)), *columns[1:]])


def unpack_keys(data: bytes, columns: int) -> np.ndarray:
    found = unpack(data, columns, np.uint64)
    found[0] = np.cumsum(found[0], dtype=np.uint64)
    return found


def bucket_edges(sorted_keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of the sorted keys begins, and where the last ends.

    Keys that differ in their last byte alone share a bucket.
    """
    firsts = np.array([(i << 64) // buckets & ~0xFF for i in range(buckets)], np.uint64)
    return np.r_[np.searchsorted(sorted_keys, firsts), len(sorted_keys)]


def sent_table(part: int, buckets: int, *columns: np.ndarray) -> pa.Table:
    """What a part sends: its columns, sorted by the first, cut into buckets."""
    edges = bucket_edges(columns[0], buckets)
    full = np.flatnonzero(np.diff(edges))
    return pa.table({
        "part": pa.array(np.full(len(full), part), pa.int32()),
        "bucket": pa.array(full, pa.int32()),
        "keys": pa.array([pack_keys([c[edges[b] : edges[b + 1]] for c in columns]) for b in full], pa.binary()),
    })


def answered(sent: DataFrame, columns: int, judge: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Let ``judge(keys)`` give one value for each key that a bucket received, in the order of the parts."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        received = [unpack_keys(x.as_py(), columns) for x in table["keys"]]
        sizes = [x.shape[1] for x in received]
        answers = judge(np.concatenate(received, axis=1))
        cut = np.split(answers, np.cumsum(sizes)[:-1])
        return pa.table({"part": table["part"], "bucket": table["bucket"], "answers": pa.array([pack([x]) for x in cut], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(answer, ANSWERS)


def read_answers(table: pa.Table, kind: type = np.uint8) -> np.ndarray:
    """A part's answers in the order of its sorted keys."""
    found = [unpack(x.as_py(), 1, kind)[0] for x in table.sort_by("bucket")["answers"]]
    return np.concatenate([np.zeros(0, kind), *found])


def occurs_again(keys: np.ndarray) -> np.ndarray:
    """Which values are there more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again = np.empty(len(keys), bool)
    again[order] = np.r_[False, same] | np.r_[same, False]
    return again
