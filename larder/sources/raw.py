"""The raw input tables, stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROFILES = "guest_profiles"
PROFILE_DOCS = "profile_docs"
ORDERS = "meal_orders"
STATS = "guest_stats"
SNAPSHOTS = "stats_snapshots"
INFO_CHANGES = "info_changes"
LOOKUP_REQUESTS = "lookup_requests"


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path as a pattern that only it matches. A stream reads a plain path as a folder
    and so misses a table stored as a single file; a pattern covers files and folders."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(input_path(data_dir, name))


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, PROFILES)


def profile_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, PROFILE_DOCS)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, ORDERS)


def stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, STATS)


def stats_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, SNAPSHOTS)


def info_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, INFO_CHANGES)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, LOOKUP_REQUESTS)
