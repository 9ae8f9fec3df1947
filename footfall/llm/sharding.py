"""Deal documents into shards of bounded size by extendible hashing.

A directory maps the first bits of a document's hash to its shard. Shards start
with as many bits as the average needs; only those over the byte limit split on
another bit, until each fits. Shards split from one entry stay listed under it, so
that the directory grows with the number of shards, not with the deepest of them.
Column expressions only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import ensure_checkpoint_dir, table_path

#: A directory of up to this many shards (about 40 bytes each) is broadcast; a larger one is joined by shuffling.
BROADCAST_SHARDS = 1 << 19


def assign_shards(docs: DataFrame, most_bytes: int = 64 << 20, text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``row`` (all its columns), ``n_bytes`` of text, ``shard`` and its ``depth`` in bits.

    ``shard`` is the hash prefix as a string of bits. A text over the limit
    gets a shard of its own; null texts have no bytes. Equal rows that exceed a
    shard together are told apart by their place in the scan.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(
        F.struct(*columns).alias("row"), F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64(*columns).alias("hash")
    )
    equal = rows.groupBy("hash").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).checkpoint()
    total = equal.agg(F.sum("bytes")).first()[0] or 0
    # At most total / most_bytes * 4 hashes can hold a quarter of a shard each.
    heavy = equal.filter((F.col("n") > 1) & (F.col("bytes") * 4 > most_bytes)).select("hash", F.lit(True).alias("heavy"))
    if heavy.isEmpty():
        spread = rows
    else:
        spread = rows.withColumn("place", F.monotonically_increasing_id()).join(heavy, "hash", "left").select(
            "row", "n_bytes", F.when(F.col("heavy"), F.xxhash64("hash", "place")).otherwise(F.col("hash")).alias("hash")
        )
    depth = first_bits = max(0, math.ceil(math.log2(max(1, total / most_bytes))))
    prefix = lambda bits: F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("long")
    shards, waiting = [], spread.select("hash", "n_bytes")
    while True:
        sizes = waiting.groupBy(prefix(depth).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).checkpoint()
        over = (F.col("bytes") > most_bytes) & (F.col("n") > 1)
        shards.append(sizes.filter(~over).select("prefix", F.lit(depth).alias("depth")))
        split = sizes.filter(over).select("prefix")
        if split.isEmpty() or depth == 62:
            shards[-1] = sizes.select("prefix", F.lit(depth).alias("depth")) if depth == 62 else shards[-1]
            break
        waiting = waiting.withColumn("prefix", prefix(depth)).join(split, "prefix", "left_semi").select("hash", "n_bytes")
        depth += 1
    listed = shards[0]
    for one in shards[1:]:
        listed = listed.unionByName(one)
    directory = listed.groupBy(F.expr(f"shiftrightunsigned(prefix, depth - {first_bits})").alias("entry")).agg(F.collect_list(F.struct("prefix", "depth")).alias("shards"))
    small = listed.count() <= BROADCAST_SHARDS
    found = spread.withColumn("entry", prefix(first_bits)).join(F.broadcast(directory) if small else directory, "entry")
    own = F.expr("filter(shards, s -> s.depth = 0 or s.prefix = shiftrightunsigned(hash, 64 - s.depth))[0]")
    return found.withColumn("own", own).select(
        "row", "n_bytes", F.expr("if(own.depth = 0, '', lpad(bin(own.prefix), own.depth, '0'))").alias("shard"), "own.depth"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its shard of at most 64 MB of text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return assign_shards(docs).select("row.doc_id", "shard", "depth", "n_bytes")
