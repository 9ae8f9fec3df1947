"""Lake scans, warehouse tables and file sinks.

* The *lake* is a folder of Parquet objects at any depth (day folders,
  ``key=value`` folders or plain names). :func:`scan_lake` reads every
  ``.parquet`` object and skips other files.
* A *warehouse table* is a Parquet folder. :func:`read_table_or_empty`
  treats only a missing folder as an empty table; every other read error
  propagates. :func:`replace_table` never touches the stored rows: it writes
  the new contents to a folder of their own beside the table and marks it
  complete last. :func:`current_version` finds the newest complete folder, so
  a failed replacement leaves the old table in place.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging, scratch)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def scan_lake(spark: SparkSession, prefix: str, schema: T.StructType) -> DataFrame:
    """Every ``.parquet`` object at any depth under ``prefix``, read with ``schema``.

    A missing prefix reads as no rows. Partition folders are not turned into
    columns; the files carry every column the schema names.
    """
    if not path_exists(spark, prefix):
        return spark.createDataFrame([], schema)
    return (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(prefix)
    )


def lake_has_files(spark: SparkSession, prefix: str) -> bool:
    """True when at least one ``.parquet`` object lies under ``prefix``."""
    if not path_exists(spark, prefix):
        return False
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .load(prefix)
        .select("path")
    )
    return not files.isEmpty()


def read_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The warehouse table at ``path``; an empty table only when the folder is missing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


COMPLETE_MARK = "_SUCCESS"


def _versions(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    """Numbers of the folders ``<path>-v<number>``, of those only that hold ``inside`` if given."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}-v*{inside}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [str(f.getPath())[:-len(inside) or None] for f in fs.globStatus(pattern) or []]
    numbers = [name.rpartition("-v")[2] for name in names]
    return [int(n) for n in numbers if n.isdecimal()]


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows now: ``path`` itself until it is first replaced."""
    done = _versions(spark, path, f"/{COMPLETE_MARK}")
    return f"{path.rstrip('/')}-v{max(done)}" if done else path


def append_to_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Add rows to a table folder, few files per date; large dates are split over several tasks."""
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def replace_table(df: DataFrame, path: str, partition_col: str) -> None:
    """Make ``df`` the contents of the table at ``path``; one writer at a time.

    The first contents go to ``path``, later ones to ``<path>-v<number>``.
    Readers switch when the new folder is marked complete. Older folders
    stay, for readers that still use them, until their owner removes them.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return append_to_table(df, path, partition_col)
    target = f"{path.rstrip('/')}-v{max(_versions(spark, path), default=0) + 1}"
    append_to_table(df, target, partition_col)
    # Written here too, since clusters can turn off Spark's own mark.
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{target}/{COMPLETE_MARK}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def write_partitions(df: DataFrame, root: str, partition_by: list[str]) -> None:
    """Write ``df`` under ``root`` partitioned by ``partition_by``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(root)
    )


SITE_LIST = T.StructType([
    T.StructField("site_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])


def write_site_list(sites: DataFrame, path: str) -> None:
    """Write the site list as one CSV file with a header, replacing the old one.

    The site list holds one row per site, so a single output file is small.
    """
    (
        sites.select("site_name", "latitude", "longitude")
        .repartition(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .csv(path)
    )


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a site list CSV written by :func:`write_site_list`."""
    return (
        spark.read.schema(SITE_LIST)
        .option("header", "true")
        .option("escape", '"')
        .csv(path)
    )
