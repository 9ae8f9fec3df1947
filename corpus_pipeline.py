"""Prepare a corpus for training a language model, stage by stage.

Low-quality documents go first, then near duplicates, repeated passages and
documents with benchmark passages; what is left is encoded. Each stage is a
function of (spark, docs, data folder); its result is written as Parquet in the
checkpoint folder and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.bpe import encode_and_decode
from footfall.llm.decontamination import find_benchmark_passages
from footfall.llm.near_dedup import near_duplicates
from footfall.llm.quality_rules import apply_quality_rules
from footfall.llm.suffix_dedup import drop_repeated_passages
from footfall.session import scratch_path, table_path


def _documents(found: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of documents again, with a new text and its length."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return found.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without the lines that fail them."""
    return _documents(apply_quality_rules(docs).filter("kept"), docs.columns, F.col("cleaned"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the least id, of each group that shares 80 in 100 word shingles."""
    others = near_duplicates(docs, percent=80).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of over 50 words, or of 400 bytes, that occur again; documents left without a word go."""
    found = drop_repeated_passages(docs, as_text=True, words=51).filter(r"kept rlike '[^\\x20\\x09-\\x0D]'")
    return _documents(found, docs.columns, F.col("kept"))


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which passages of benchmark items make up less than a twentieth."""
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return _documents(found.filter("not contaminated"), docs.columns, F.col("text"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, four little-endian bytes each, and the text that they decode to.

    They take the place of any columns ``ids`` and ``decoded`` that the documents came with.
    """
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("text", "ids", "decoded")]
    return encode_and_decode(docs).select(*others, "ids", "decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", keep_clean_of_benchmarks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of a data folder through all stages."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
