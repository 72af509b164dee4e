"""Approximate and frequent-value counts for very large order volumes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ sketches: 1%, so a 5% error bound sits
# five deviations away.
DEFAULT_RSD = 0.01


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float = DEFAULT_RSD,
                       name: str = "n_approx") -> DataFrame:
    """Estimated distinct non-NULL ``value`` count per non-NULL ``key`` that has one.

    Each task keeps one fixed-size sketch per key and only sketches cross the shuffle, so
    memory per group stays constant however many values it has.
    """
    return (df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key)
            .agg(F.approx_count_distinct(value, rsd).cast("long").alias(name)))


def frequent_values(df: DataFrame, columns: Sequence[str], min_share: float,
                    group_name: str = "course", key_name: str = "dish",
                    name: str = "n_approx") -> DataFrame:
    """Values whose share of their column's non-NULL rows is at least ``min_share``.

    Counts per (column, value) are combined inside every task before the shuffle, so the
    exchange carries one row per distinct value per task and never the rows themselves;
    each column's total is a second aggregation, one row per column, joined back. The counts are exact, which meets
    any error bound on counts and membership.
    """
    pairs = (df.select(*columns).unpivot([], list(columns), group_name, key_name)
             .where(F.col(key_name).isNotNull()))
    counts = pairs.groupBy(group_name, key_name).agg(F.count(F.lit(1)).alias(name))
    # One total per named column, so broadcasting them is safe at any scale.
    totals = F.broadcast(counts.groupBy(group_name).agg(F.sum(name).alias("_total")))
    return (counts.join(totals, group_name)
            .where(F.col(name) >= F.lit(min_share) * F.col("_total"))
            .select(group_name, key_name, F.col(name).cast("long").alias(name)))
