"""Group near-duplicate documents by the overlap of their word shingles.

Documents with equal shingle sets form one class. A class is posted under each
coordinate of its MinHash signature together with the value there; classes that
meet in a posting are candidates, and so are those that others join. Each such
group of candidates is then compared on full sets, in blocks when it is large,
so that no list of pairs is ever written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.arrays import range_hashes
from footfall.llm.components import connected_components
from footfall.llm.shingles import shingle_sets, signatures
from footfall.session import ensure_checkpoint_dir, table_path

#: A coordinate joins the minima of so many permutations; a link at the threshold shares none with this chance.
MINIMA, MISSED = 4, 1e-7
BLOCK, TILE = 2000, 2048


def signature_length(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** MINIMA))


def linked(values: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each of some sets, the first that it is linked with, directly or over others."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    of = np.repeat(np.arange(n), sizes)[counts[column] > 1]
    column = shared[column[counts[column] > 1]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, TILE):
        a, b = np.searchsorted(column, (first, first + TILE))
        tile = np.zeros((n, min(TILE, int(column[-1]) + 1 - first)), np.float32)
        tile[of[a:b], column[a:b] - first] = 1
        common += tile @ tile.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    root = np.arange(n)
    for i in range(n):
        if root[i] == i:
            waiting = [i]
            while waiting:
                new = np.flatnonzero(near[waiting.pop()] & (root > i))
                root[new] = i
                waiting.extend(new.tolist())
    return root


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the least id that it is linked with.

    Two documents are linked when they share at least ``percent`` hundredths of
    all their ``size``-word shingles. Documents without words link with nothing.
    Rows with one id are compared as they are, and a null id names no component:
    such a row has that of its partners, or null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    length = signature_length(percent)
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, values, bounds in shingle_sets(batch["text"], size):
                signed = signatures(values, bounds, length, MINIMA)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"][first : first + len(signed)], "n_shingles": np.diff(bounds),
                    "name": range_hashes(values, bounds[:-1], bounds[1:]).view(np.int64),
                    "signature": pa.FixedSizeListArray.from_arrays(signed.view(np.int64).ravel(), length).cast(pa.list_(pa.int64())),
                })

    signed = named.mapInArrow(sign, "doc_id long, n_shingles long, name long, signature array<long>").checkpoint()
    classes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("name", "n_shingles").agg(F.min("doc_id").alias("a"), F.first("signature").alias("signature"))
    postings = classes.select("a", F.explode("signature").alias("posting"))
    firsts = postings.groupBy("posting").agg(F.min("a").alias("b"), F.count("*").alias("n")).filter("n > 1")
    groups = connected_components(postings.join(firsts, "posting").select("a", "b"))
    links = connected_components(confirmed_links(named, groups, percent, size))
    found = classes.select("name", "n_shingles", "a").join(links.withColumnRenamed("node", "a"), "a", "left")
    found = found.select("name", "n_shingles", F.coalesce("component", "a").alias("component"))
    return signed.select("doc_id", "n_shingles", "name").join(found, ["name", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def confirmed_links(named: DataFrame, groups: DataFrame, percent: int, size: int) -> DataFrame:
    """Links (a, b) that join what full sets join, within each group of candidates (node, component).

    Members of a group over ``BLOCK`` are dealt into blocks, and every two blocks meet once.
    """
    counted = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).checkpoint()
    tasks = groups.count() // BLOCK + 1
    members = groups.join(counted, "component").withColumn("block", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    dealt = members.withColumn("other", other).filter("blocks = 1 or other <> block").select(
        F.col("node").alias("doc_id"), "component",
        F.expr(f"if(blocks = 1, pmod(xxhash64(component), {tasks}), xxhash64(component, least(block, other), greatest(block, other)))").alias("task"),
    )

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("component", "ascending"), ("doc_id", "ascending")])
        ids, group = table["doc_id"].to_numpy(), table["component"].to_numpy()
        sets = [values[a:b] for _, values, bounds in shingle_sets(table["text"].combine_chunks(), size) for a, b in zip(bounds[:-1], bounds[1:])]
        cuts, found = np.r_[np.flatnonzero(np.r_[True, group[1:] != group[:-1]]), len(group)], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            bounds = np.r_[0, np.cumsum([len(x) for x in sets[a:b]])]
            found.append(ids[a:b][linked(np.concatenate(sets[a:b]), bounds, percent)])
        return pa.table({"a": ids, "b": np.concatenate(found)})

    return named.join(dealt, "doc_id").groupBy("task").applyInArrow(confirm, "a long, b long")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its near-duplicate group at 85 in 100 shared shingles, and whether it stands for the group."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return near_duplicates(docs).withColumn("kept", F.col("doc_id") == F.col("component_id"))
