"""Parquet lake layers: bronze, silver and date-partitioned gold.

Every reader declares its schema, so column pruning and filter pushdown reach the
Parquet scan, an empty folder reads as an empty table, and types never drift between
jobs.  Writers replace their folder as a whole; gold is one folder per invoice date.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas


def table_path(folder: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named Parquet table (for example ``invoice_lines``) from a folder."""
    return spark.read.parquet(table_path(folder, name))


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which on a cluster is shared storage.

    Read from the running context (``spark.checkpoint.dir`` or ``setCheckpointDir``).
    Only a local session without one, as in a test, gets a new temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` evaluated once and saved under the session's shared checkpoint folder.

    For small results that a job uses several times, such as daily gold (one row per
    day): later uses read the saved rows instead of recomputing them from the lines,
    and the loss of an executor does not send the work back to the source.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def work_root(spark: SparkSession, name: str = "run") -> str:
    """A fresh, uniquely named folder for one job's intermediate and output tables.

    It lies under :func:`shared_folder`, so every executor and the driver reach the
    same files, and a lost executor's work can be recomputed from them.
    """
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan an unpartitioned layer (bronze or silver) with a declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, schemas.BRONZE)


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_layer(spark, path, schemas.SILVER)


def _write_replacing(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_bronze(df: DataFrame, path: str) -> None:
    """Land typed rows unfiltered, replacing earlier bronze output."""
    _write_replacing(df.select(*schemas.BRONZE_COLUMNS), path)


def write_silver(df: DataFrame, path: str) -> None:
    """Replace the whole silver table."""
    _write_replacing(df.select(*schemas.SILVER.fieldNames()), path)


def write_silver_by_month(df: DataFrame, path: str) -> None:
    """Replace silver, one folder per calendar month (``YYYY-MM``); undated lines have their own.

    The rebalance gathers a month's lines into few files and splits large months.
    """
    lines = df.select(*schemas.SILVER.fieldNames(), F.date_format("invoice_ts", "yyyy-MM").alias("month"))
    lines.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(path)


def read_silver_by_month(spark: SparkSession, path: str) -> DataFrame:
    """Silver and its ``month``, null for undated lines; a filter on it opens only those folders."""
    return spark.read.schema(T.StructType([*schemas.SILVER.fields, T.StructField("month", T.StringType())])).parquet(path)


def _gold_partitions(df: DataFrame) -> DataFrame:
    # Every date in exactly one task, so each date folder gets a single file.  Daily
    # gold arrives hash-partitioned by date already, and adaptive execution coalesces
    # that tiny shuffle into one task that would create every date folder in turn;
    # partitioning on a hash of the date is not taken for the same partitioning, so
    # the write keeps this explicit number of tasks.  (A range repartition would also
    # work but samples its input in an extra pass over the whole upstream plan.)
    tasks = max(1, df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, F.xxhash64("invoice_date"))


def write_gold(df: DataFrame, path: str) -> None:
    """Write gold one folder per invoice date, replacing the whole gold folder.

    Dates absent from ``df`` disappear: the overwrite is static whatever the session's
    ``partitionOverwriteMode`` is.
    """
    (
        _gold_partitions(df.select(*schemas.GOLD.fieldNames()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("invoice_date")
        .parquet(path)
    )


def merge_gold_days(df: DataFrame, path: str) -> None:
    """Replace only the date folders present in ``df``; all other dates stay as written."""
    (
        _gold_partitions(df.select(*schemas.GOLD.fieldNames()))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("invoice_date")
        .parquet(path)
    )


def _has_files(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Existing folders or files that match a glob pattern; only the levels with a wildcard are listed."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().toString() for status in fs.globStatus(hpath) or []]


def read_gold(
    spark: SparkSession,
    path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Read gold back, taking the date from the folder names.

    The schema is declared, so gold written empty (or not at all) reads as 0 rows.
    ``start`` and ``end`` (inclusive) become a partition filter: Spark lists all date
    folders, but opens no file of other dates.
    """
    if not _has_files(spark, path):
        return spark.createDataFrame([], schemas.GOLD)
    df = (
        spark.read.schema(
            T.StructType(schemas.GOLD_FILE.fields + [T.StructField("invoice_date", T.DateType())])
        )
        .option("basePath", path)
        .parquet(path)
        .select(*schemas.GOLD.fieldNames())
    )
    if start is not None:
        df = df.where(F.col("invoice_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("invoice_date") <= F.lit(end).cast("date"))
    return df


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for code that must look at a local folder."""
    return path[len("file:") :] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    return _has_files(spark, path)


__all__ = [
    "exists",
    "shared_folder",
    "local_path",
    "merge_gold_days",
    "read_bronze",
    "read_gold",
    "read_layer",
    "read_silver",
    "read_silver_by_month",
    "read_table",
    "table_path",
    "work_root",
    "write_bronze",
    "write_gold",
    "write_silver",
    "write_silver_by_month",
]
