"""Parquet lake reader: one file (or folder) per table, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table of the lake with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "adjusted_prices")


def read_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fundamentals")


def read_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "securities")


def read_filing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_receipts")
