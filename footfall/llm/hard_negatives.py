"""Mine hard negatives: rows of another label that score nearly as high as an anchor's own kind.

A search deals all rows into parts and the queries into slices; each pair of a
part and a slice is one task. The task indexes its rows dimension by dimension,
but leaves out the last dimensions of a row wherever the norms of what is left
cannot lift it to the threshold. Partial scores over the index, plus what the
remaining norms allow, tell which rows need their full score. A query whose
window is not full yet goes again with a lower threshold, down to the window's
floor, so nothing is missed. The first rows of each task are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a part, queries in a slice, and queries that a task scores together.
PART_ROWS, SLICE_QUERIES, TOGETHER = 2048, 4096, 256
#: Neighbouring dimensions that are indexed, or left out, together.
STEP = 8
#: Scaled components stay below this, so that scores are exact in double precision.
MOST = 1 << 22
FOUND = "anchor_id long, positive_id long, vec_id long, score long, most long"


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x), of the rows that can take part.

    Rows with a null label or vector, or with a null, non-finite or huge
    component (``MOST`` or more after scaling) take no part.
    """
    size = F.lit(MOST / scale)
    return embeddings.filter(
        F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < size)), F.lit(False))
    ).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _width(column: pa.ChunkedArray) -> int:
    return int(column.combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max(initial=0))


def remaining_norms(matrix: np.ndarray) -> np.ndarray:
    """Norm of each row from dimension 0, STEP, 2 * STEP, ... to its end, and a last column of zeros."""
    squares = np.add.reduceat(matrix**2, np.arange(0, matrix.shape[1], STEP), axis=1)
    norms = np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-9)
    return np.c_[norms, np.zeros(len(matrix))]


def scores_above(rows: np.ndarray, norms: np.ndarray, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may reach a query's ``least``, and their full scores with all queries."""
    limits = remaining_norms(queries)
    indexed = norms[:, :-1] * limits[:, :-1].max(axis=0) >= least.min()
    partial = np.zeros((len(rows), len(queries)))
    for step in range(indexed.shape[1]):
        listed, dims = np.flatnonzero(indexed[:, step]), slice(step * STEP, (step + 1) * STEP)
        partial[listed] += rows[listed, dims] @ queries[:, dims].T
    known = indexed.sum(axis=1)
    able = partial + norms[np.arange(len(rows)), known][:, None] * limits[:, known].T >= least
    alive = np.flatnonzero(able.any(axis=1))
    partial = partial[alive]
    for step in range(indexed.shape[1]):
        left, dims = np.flatnonzero(~indexed[alive, step]), slice(step * STEP, (step + 1) * STEP)
        partial[left] += rows[alive[left], dims] @ queries[:, dims].T
    return alive, partial


def _distinct_ids(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions in order of id; of equal ids the one of least label, then vector."""
    order = np.argsort(ids, kind="stable")
    if len(ids) and (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*rows.T[::-1], labels, ids))
        order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    return order


def _search(rows: pa.Table, queries: pa.Table, wanted: int, same_label: bool) -> pa.Table:
    """The first ``wanted`` rows in each query's window, among these rows."""
    found: list[np.ndarray] = []
    width = max(_width(rows["vector"]), _width(queries["vector"]), 1)
    if len(rows) and len(queries):
        ids, labels, matrix = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        order = _distinct_ids(ids, labels, matrix)
        heavy = np.argsort(-(matrix**2).sum(axis=0), kind="stable")
        ids, labels, matrix = ids[order], labels[order], matrix[order][:, heavy]
        norms = remaining_norms(matrix)
        asked = _matrix(queries["vector"], width)[:, heavy]
        anchor, label, floor, most = (queries[c].to_numpy() for c in ("anchor_id", "label", "least", "most"))
        top = np.sqrt((asked**2).sum(axis=1)) * norms[:, 0].max() + 1
        for first in range(0, len(asked), TOGETHER):
            waiting, drop = np.arange(first, min(first + TOGETHER, len(asked))), 1 / 16
            while len(waiting):
                least = np.maximum(floor[waiting], np.minimum(most[waiting], top[waiting]) - drop * top[waiting])
                alive, scores = scores_above(matrix, norms, asked[waiting], least)
                fits = (scores >= least) & (scores <= most[waiting]) & (ids[alive][:, None] != anchor[waiting])
                fits &= (labels[alive][:, None] == label[waiting]) == same_label
                full = (fits.sum(axis=0) >= wanted) | (least <= np.maximum(floor[waiting], -top[waiting]))
                scores = np.where(fits & full, scores, -np.inf)
                if len(alive) > wanted:
                    scores[scores < np.partition(scores, -wanted, axis=0)[-wanted]] = -np.inf
                row, query = np.nonzero(scores > -np.inf)
                order = np.lexsort((row, -scores[row, query], query))
                row, query = row[order], query[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                row, query = row[place < wanted], query[place < wanted]
                found.append(np.stack([waiting[query], ids[alive[row]], scores[row, query].astype(np.int64)]))
                waiting, drop = waiting[~full], drop * 2
    query, vec_id, score = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    asked_for = queries.select(["anchor_id", "positive_id"]).take(pa.array(query))
    return pa.table({
        "anchor_id": asked_for["anchor_id"], "positive_id": asked_for["positive_id"],
        "vec_id": vec_id, "score": score, "most": queries["most"].take(pa.array(query)),
    })


def first_in_windows(rows: DataFrame, queries: DataFrame, wanted: int, same_label: bool) -> DataFrame:
    """For each query the first ``wanted`` rows with a score in [least, most], with their ``rank``.

    ``queries`` has anchor_id, positive_id, label, vector, least and most. Higher
    scores come first, then smaller ids. An anchor never finds its own id.
    """
    parts, slices = -(-max(1, rows.count()) // PART_ROWS), -(-max(1, queries.count()) // SLICE_QUERIES)
    # Equal numbers of different types are dealt to different tasks, so part and slice are int on both sides.
    dealt = rows.select(
        "vec_id", F.col("label").cast("long"), "vector",
        F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"),
    )
    asked = queries.select(
        "anchor_id", "positive_id", F.col("label").cast("long"), "vector", "least", "most",
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(slices)).cast("int").alias("slice"),
    )

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(rows, queries, wanted, same_label)

    found = dealt.groupBy("part", "slice").cogroup(asked.groupBy("part", "slice")).applyInArrow(search, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted)


def hard_negatives(
    embeddings: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Anchors are the rows of ``embeddings`` (vec_id, embedding, label; more
    columns are ignored) whose id is divisible by ``anchor_every``. Their
    positives are the first rows of the same label. A negative has another label
    and scores from ``least_percent`` of the positive's score up to that score.
    Scores are inner products of scaled vectors (see ``scaled_vectors``); ties go
    to the smaller id. Of rows with one id, that of least label and vector
    counts. Missing components of shorter vectors count as zero.
    """
    rows = scaled_vectors(embeddings, scale)
    anchors = rows.filter(F.col("vec_id") % anchor_every == 0).groupBy(F.col("vec_id").alias("anchor_id")).agg(
        F.min(F.struct("label", "vector")).alias("own")
    ).select("anchor_id", "own.*")
    widest = F.lit(1 << 62)
    near = first_in_windows(
        rows, anchors.select("*", F.col("anchor_id").alias("positive_id"), (-widest).alias("least"), widest.alias("most")), positives, True
    ).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("most")).filter("most >= 0").checkpoint()
    windows = near.withColumn("least", F.expr(f"({least_percent} * most + 99) div 100")).join(anchors, "anchor_id")
    return first_in_windows(rows, windows, negatives, False).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        F.col("most").alias("positive_score"), F.col("score").alias("negative_score"),
    )
