"""Keyed Parquet tables that are merged in place, touched partitions only.

A keyed table lives in ``root/table``, partitioned by a coarse column (a month,
a year, a symbol bucket). Merging a set of rows

1. finds the partitions the rows touch (a short list: bounded by the calendar
   and the bucket count, not by the data),
2. reads only those partitions of the current table (partition pruning),
3. combines old and new rows with a caller-supplied rule,
4. writes the result to ``root/_staging/<tag>`` and from there replaces exactly
   those partitions (dynamic partition overwrite).

Untouched partitions are never rewritten. ``tag`` names the merge (a delivery or
a micro-batch); finished tags are logged under ``root/_applied`` so a replayed
delivery is skipped, and a merge interrupted before its log entry is simply run
again: every combine rule used in this library is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.stages import folder_exists, remove_folder, touch

Combine = Callable[[DataFrame | None, DataFrame], DataFrame]


def table_path(root: str) -> str:
    return f"{root.rstrip('/')}/table"


def _applied_path(root: str, tag: str) -> str:
    return f"{root.rstrip('/')}/_applied/{tag}"


def is_applied(spark: SparkSession, root: str, tag: str) -> bool:
    return folder_exists(spark, _applied_path(root, tag))


def mark_applied(spark: SparkSession, root: str, tag: str) -> None:
    """Log a finished merge with an empty marker file (written after the merge commits)."""
    touch(spark, _applied_path(root, tag))


def read_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current table, or None before its first merge (or while it holds no rows)."""
    path = table_path(root)
    # Dynamic partition overwrites leave no _SUCCESS marker at the table root,
    # so a keyed table exists when its folder does and holds readable files.
    if not folder_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        # Every partition may have been removed; any other failure is the caller's to see.
        if e.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def partition_filter(partition_cols: Sequence[str], values: list[tuple]) -> F.Column:
    """A filter on partition columns selecting exactly ``values`` (pruned at the scan).

    One flat IN list (a hash set once it is long), however many partitions are
    touched; several partition columns are compared as one joined text key.
    """
    cols = list(partition_cols)
    if len(cols) == 1:
        return F.col(cols[0]).isin([v[0] for v in values])
    key = F.concat_ws("\u0001", *[F.col(c).cast("string") for c in cols])
    return key.isin(["\u0001".join(str(x) for x in v) for v in values])


def merge(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    partition_cols: Sequence[str],
    combine: Combine,
    tag: str,
    extra_partitions: Callable[[list[tuple]], list[tuple]] | None = None,
    drop_empty: bool = False,
) -> list[tuple]:
    """Merge ``rows`` into the keyed table at ``root``; returns the partitions rewritten.

    ``combine(old, new)`` receives the current rows of the touched partitions
    (or None for a new table) and the incoming rows, and returns the complete
    new content of those partitions. ``extra_partitions`` may widen the set of
    partitions handed to ``combine`` (e.g. neighbouring years). With
    ``drop_empty``, touched partitions for which ``combine`` returns no rows are
    removed; rules that always return rows for every touched partition skip
    that check.
    """
    if is_applied(spark, root, tag):
        return []
    partition_cols = list(partition_cols)
    touched = [tuple(r) for r in rows.select(*partition_cols).distinct().collect()]
    if extra_partitions is not None:
        touched = sorted(set(touched) | set(extra_partitions(touched)))
    if touched:
        current = read_table(spark, root)
        old = current.where(partition_filter(partition_cols, touched)) if current is not None else None
        # Rows of a partition meet in as many tasks as its size asks for, so each gets few files.
        merged = combine(old, rows).hint("rebalance", *partition_cols)
        if current is None:
            # Nothing is read from the table yet, so the first merge writes it directly.
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*partition_cols)
                .parquet(table_path(root))
            )
            mark_applied(spark, root, tag)
            return touched
        staging = f"{root.rstrip('/')}/_staging/{tag}"
        merged.write.mode("overwrite").partitionBy(*partition_cols).parquet(staging)
        staged = spark.read.schema(merged.schema).parquet(staging)
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(table_path(root))
        )
        if drop_empty:
            # Touched partitions that came out empty are removed, so the table
            # holds exactly what the combine rule produced.
            present = {tuple(r) for r in staged.select(*partition_cols).distinct().collect()}
            for values in set(touched) - present:
                folder = "/".join(f"{c}={v}" for c, v in zip(partition_cols, values))
                remove_folder(spark, f"{table_path(root)}/{folder}")
        remove_folder(spark, staging)
    mark_applied(spark, root, tag)
    return touched


def replace_by_key(keys: Sequence[str]) -> Combine:
    """Combine rule for tables holding the latest value per key: new rows replace old ones."""

    def combine(old: DataFrame | None, new: DataFrame) -> DataFrame:
        if old is None:
            return new
        kept = old.join(new.select(*keys), list(keys), "left_anti")
        return kept.unionByName(new.select(*old.columns))

    return combine
