"""Remove word passages that an earlier document already holds.

Every run of ``window`` neighbouring words is an edge of the corpus's graph of
word sequences. Edges that a document with a smaller id has too are found by an
exchange of their hashes; neighbouring repeated edges of a document compact
into one path, and the words on it go. All edges are judged on the input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import chunk_words, covered, text_chunks, window_hashes, window_owners
from footfall.llm.exchange import SENT, answered, packed_rows, part_count, read_answers, sent_table, with_rows
from footfall.session import table_path

RESULT = "n_words long, n_removed long, n_paths long, kept string"


def drop_earlier_passages(docs: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (its other columns), ``n_words``, ``n_removed``, ``n_paths`` and ``kept``.

    ``kept`` has the remaining words joined by one space. Words are what ASCII
    white space separates. A null text has none; a text shorter than the
    window loses none. Rows with one id count as one document and keep what
    only they share. A null id comes after every other.
    """
    size, bounds = docs.agg(F.sum(F.octet_length(text)), F.count(doc_id)).first()
    parts = part_count(size or 0)
    cuts = docs.agg(F.percentile_approx(F.col(doc_id).cast("double"), [i / parts for i in range(1, parts)] or [0.5], 100_000)).first()[0] if bounds else None
    splits = [-float("inf"), *sorted({*(cuts or [0.0])}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep")
    packed = packed_rows(docs, text).withColumn("doc", F.col(f"row.{doc_id}").cast("long"))
    packed = ranges.transform(packed.withColumn("place", F.col("doc").cast("double")))
    packed = packed.select(F.col("range").cast("int").alias("part"), "doc", "text", "row")

    def windows(table: pa.Table):
        """For each chunk: the chunk, its words, and the start, owner and hash of each window."""
        for chunk in text_chunks(table["text"].combine_chunks()):
            words = chunk_words(chunk)
            starts, owners = window_owners(words.bounds, window)
            yield chunk, words, starts, owners + chunk.first, window_hashes(words.hashes, window)[starts]

    def send(table: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate([np.unique(x[-1]) for x in windows(table)]))
        return sent_table(table["part"][0].as_py(), parts, keys)

    def held_before(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys[0], kind="stable")
        found = np.empty(len(order), bool)
        found[order] = np.r_[False, keys[0][order][1:] == keys[0][order][:-1]]
        return found

    def settle(table: pa.Table, answers: pa.Table) -> pa.Table:
        ids = table["doc"].fill_null(np.iinfo(np.int64).max).to_numpy()
        found = [(starts, ids[owners], keys) for _, _, starts, owners, keys in windows(table)]
        keys, place = np.unique(np.concatenate([x[2] for x in found]), return_inverse=True)
        owners = np.concatenate([x[1] for x in found])
        first = np.full(len(keys), np.iinfo(np.int64).max)
        np.minimum.at(first, place, owners)
        repeated = (read_answers(answers)[place] > 0) | (first[place] < owners)
        counts, kept, done = [], [], 0
        for (starts, _, _), chunk in zip(found, text_chunks(table["text"].combine_chunks())):
            words = chunk_words(chunk)
            gone = covered(starts[repeated[done : done + len(starts)]], window, len(words.starts))
            done += len(starts)
            data = chunk.data.tobytes()
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                lost = gone[a:b]
                paths = int(np.count_nonzero(lost[1:] & ~lost[:-1])) + int(b > a and lost[0])
                counts.append((int(b - a), int(np.count_nonzero(lost)), paths))
                stay = np.flatnonzero(~lost) + a
                kept.append(b" ".join([data[s:e] for s, e in zip(words.starts[stay].tolist(), words.ends[stay].tolist())]).decode())
        n_words, n_removed, n_paths = zip(*counts)
        return pa.table({"row": table["row"], "n_words": n_words, "n_removed": n_removed, "n_paths": n_paths, "kept": pa.array(kept, pa.string())})

    sent = packed.groupBy("part").applyInArrow(send, SENT)
    answers = answered(sent, 1, held_before)
    return packed.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(settle, with_rows(packed, RESULT))


def documents_without_earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words earlier documents hold in runs of 13, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return drop_earlier_passages(docs).select(
        "row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"), "n_paths"
    )
