"""Stored stage tables (Parquet) and CSV edges.

Writers refuse an existing path unless replacement is requested, so a finished
stage is never silently overwritten, and a rerun with ``replace=True`` rewrites
it whole (Spark's commit protocol publishes a table only when its job succeeds,
so a stopped run leaves no half table and a rerun never doubles rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Cells keep the white space around their text, in writers and readers.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_stage(
    df: DataFrame, path: str, replace: bool = False, partition_by: Sequence[str] | None = None
) -> None:
    writer = df.write.mode(write_mode(replace))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_stage(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored stage, optionally putting its columns back in a fixed order
    (partition columns come last when a partitioned table is read back)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed table is stored at ``path``.

    Spark's commit protocol writes the ``_SUCCESS`` marker only when a write job
    commits, so a stopped write never counts as a stored table. This is a
    metadata call on the file system, not a Spark job.
    """
    marker, fs = _file_system(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def write_sorted_csv(
    df: DataFrame, path: str, order_by: Sequence[str], replace: bool = False, header: bool = True
) -> None:
    """Write ``df`` as exactly one CSV part file, rows in ``order_by`` order.

    One file means one task, which sorts (and spills) what it writes. For larger
    exports use :func:`write_csv`.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*[F.col(c).asc() for c in order_by])
        .write.mode(write_mode(replace))
        .options(header=str(header).lower(), **KEEP_SPACES)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, replace: bool = False, header: bool = True) -> None:
    """Write ``df`` as CSV, one part per task."""
    df.write.mode(write_mode(replace)).options(header=str(header).lower(), **KEEP_SPACES).csv(path)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (a metadata call on the file system)."""
    hadoop_path, fs = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path`` (parents included)."""
    hadoop_path, fs = _file_system(spark, path)
    fs.create(hadoop_path, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (e.g. a staging copy).

    Uses the Hadoop file system of the path, so it works on any cluster store.
    """
    hadoop_path, fs = _file_system(spark, path)
    fs.delete(hadoop_path, True)
