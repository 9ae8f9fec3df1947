"""Readers for the stored input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every read uses the declared schema from :mod:`footfall.sources.schemas`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.session import table_path
from footfall.sources.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from data folder ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Named access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
