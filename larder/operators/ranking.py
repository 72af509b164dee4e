"""Distinct counts per group and top-k / bottom-k rankings of the groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.dedup import deal
from larder.session import new_work_dir


def count_distinct_by(df: DataFrame, key: str, value: str, name: str = "n",
                      rows: int | None = None) -> DataFrame:
    """Exact distinct non-NULL ``value`` count per non-NULL ``key``; a group can score 0.

    For values that seldom repeat, give the number of ``rows`` (see ``_count_dealt``).
    """
    if rows is not None:
        return _count_dealt(df.where(F.col(key).isNotNull()), {key: key}, value, rows).select(
            F.col("key").alias(key), F.col("n").alias(name))
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct(F.col(value)).alias(name)))


def _count_dealt(df: DataFrame, rankings: Mapping[str, str], value: str, rows: int) -> DataFrame:
    """``ranking, key, n``: distinct non-NULL ``value`` per key, for each ranking's key column.

    Combining before the shuffle would hold nearly every row in memory and save none if values seldom
    repeat. The ``rows`` of ``df`` are dealt by value instead, once for all rankings; each task then
    counts its own values. Rows without a value are dealt by their keys.
    """
    keys = list(dict.fromkeys(rankings.values()))
    known = F.col(value).isNotNull()
    other = F.hash(*keys).cast(df.schema[value].dataType)
    dealt = deal(df.select(*keys, known.alias("_known"),
                           F.when(known, F.col(value)).otherwise(other).alias("_value")), rows, "_value")
    pairs = [F.struct(F.lit(name).alias("ranking"), F.col(key).alias("key")) for name, key in rankings.items()]
    return (dealt.select("_known", "_value", F.inline(F.array(*pairs))).where(F.col("key").isNotNull()).distinct()
            .groupBy("ranking", "key").agg(F.count(F.when(F.col("_known"), 1)).alias("n")))


def rank_groups(counts: DataFrame, key: str, k: int = 10, ascending: bool = False,
                name: str = "n", partition_by: Sequence[str] = ()) -> DataFrame:
    """Keep the ``k`` groups with the largest (or smallest) ``name``; ties go to the smaller key.

    ``rank`` numbers the kept groups 1..k. With ``partition_by`` the ranking restarts in every
    partition. The filter on ``row_number`` lets Spark keep only the best k rows of each task
    before the final exchange.
    """
    measure = F.col(name).asc() if ascending else F.col(name).desc()
    w = Window.partitionBy(*partition_by).orderBy(measure, F.col(key).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("long"))
            .where(F.col("rank") <= k))


def top_groups(df: DataFrame, key: str, value: str, k: int = 10, ascending: bool = False,
               name: str = "n", rows: int | None = None) -> DataFrame:
    """``count_distinct_by`` followed by ``rank_groups``: columns ``key, n, rank``."""
    counts = count_distinct_by(df, key, value, name, rows)
    return rank_groups(counts, key, k, ascending, name).select(key, name, "rank")


def top_groups_per_column(df: DataFrame, columns: Sequence[str], value: str, k: int = 10,
                          group_name: str = "course", key_name: str = "dish",
                          name: str = "n", rows: int | None = None) -> DataFrame:
    """``top_groups`` for several key columns of one type in one pass over ``df``:
    ``group_name, rank, key_name, name``, the group being the key column's name."""
    ranked = top_groups_together(df, {c: (c, value) for c in columns}, k,
                                 rare=value if rows is not None else None, rows=rows)
    return ranked.select(F.col("ranking").alias(group_name), "rank",
                         F.col("key").alias(key_name), F.col("n").alias(name))


def top_groups_together(df: DataFrame, rankings: Mapping[str, tuple[str, str]], k: int = 10,
                        ascending: Mapping[str, str] | None = None, rare: str | None = None,
                        rows: int | None = None) -> DataFrame:
    """Several ``top_groups`` rankings from one pass over ``df``: ``ranking, rank, key, n``.

    ``rankings`` maps a ranking name to its ``(key column, counted column)``; all key columns
    share one type, as do all counted columns. Every row of ``df`` is unpivoted into one
    (ranking, key, value) triple per ranking and counted in a single aggregation, so ``df``
    is read once however many rankings there are. ``ascending`` adds bottom-k rankings over
    the counts of an existing one: it maps the new name to the ranking it reverses.

    ``rare`` names a counted column whose values seldom repeat in the ``rows`` of ``df``. Its
    rankings are counted apart, over rows that are moved once for all of them.
    """
    by_rare = {name: key for name, (key, value) in rankings.items() if value == rare}
    others = [F.struct(F.lit(name).alias("ranking"), F.col(key).alias("key"), F.col(value).alias("value"))
              for name, (key, value) in rankings.items() if value != rare]
    found = [_count_dealt(df, by_rare, rare, rows)] if by_rare else []
    if others:
        found.append(df.select(F.inline(F.array(*others))).where(F.col("key").isNotNull())
                     .groupBy("ranking", "key").agg(F.count_distinct("value").alias("n")))
    counts = reduce(DataFrame.unionByName, found)
    parts = [rank_groups(counts, "key", k, False, "n", partition_by=["ranking"])]
    for name, source in (ascending or {}).items():
        reversed_counts = (counts.where(F.col("ranking") == source)
                           .withColumn("ranking", F.lit(name)))
        parts.append(rank_groups(reversed_counts, "key", k, True, "n", partition_by=["ranking"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("ranking", "rank", "key", "n")


def count_smaller(df: DataFrame, column: str) -> DataFrame:
    """``column, smaller``: for each distinct value, how many rows of ``df`` have a smaller one.

    Values are cut into ranges that are counted and ranked side by side; only the ranges' totals, one row
    each, are summed in one task. Rows with equal values are counted before they are moved.
    """
    path = new_work_dir(df.sparkSession, "ranks")
    (df.groupBy(column).agg(F.count(F.lit(1)).alias("_rows")).repartitionByRange(column)
     .withColumn("_range", F.spark_partition_id()).write.parquet(path))
    values = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (values.groupBy("_range").agg(F.sum("_rows").alias("_total"))
               .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")))
    within = (Window.partitionBy("_range").orderBy(column)
              .rowsBetween(Window.unboundedPreceding, -1))
    return values.join(offsets, "_range").select(
        column, (F.col("_offset") + F.coalesce(F.sum("_rows").over(within), F.lit(0))).alias("smaller"))
