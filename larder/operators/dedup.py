"""Duplicate elimination.

The operators on duplicates are aggregations, so Spark combines repeats inside each map task before the
shuffle: a record repeated across a third of the input reaches the reducers as one row per
task, not as a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# An aggregation holds each distinct row of its task, and a task that reads columnar files gets millions.
ROWS_PER_TASK = 100_000
# Up to so many tasks Spark deals rows straight to files; beyond, it sorts them in memory first.
UNSORTED_TASKS, MOST_ROWS_PER_TASK = 200, 2_000_000
# A later join splits a frequent key only between the tasks that its rows come from, so small tables get some too.
SPLIT_ROWS, SPLIT_TASKS = 5_000, 8


def deal(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``columns`` over so many tasks that none has to hold
    more than ``MOST_ROWS_PER_TASK``, however large the table is. For rows that seldom repeat in ``columns``."""
    tasks = max(min(1 + rows // ROWS_PER_TASK, UNSORTED_TASKS), 1 + rows // MOST_ROWS_PER_TASK)
    return df.repartition(max(tasks, min(1 + rows // SPLIT_ROWS, SPLIT_TASKS)), *columns)


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct combinations of ``columns`` (all by default); NULL equals NULL."""
    cols = list(columns) if columns else df.columns
    return df.select(*cols).distinct()


def first_occurrences(df: DataFrame, key_columns: Sequence[str],
                      order_columns: Sequence[str]) -> DataFrame:
    """One row per distinct ``key_columns`` combination, with the ``order_columns`` values of
    its first occurrence (smallest in lexicographic order). NULL keys equal each other."""
    first = F.min(F.struct(*order_columns)).alias("_first")
    return (df.groupBy(*key_columns).agg(first)
            .select(*key_columns, *[F.col(f"_first.{c}").alias(c) for c in order_columns]))

