"""What a table with inserts and deletes held at any moment.

A delete removes every row of its key that is there. So deletes cut a key's time into spans, numbered by
how many deletes came before, and a row is there from its insert to the end of its span. A question about
a moment only has to meet the rows of that moment's span, not all changes of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.changes import normalized_op

ADDED = ["added_by", "added_at"]
REMOVED = ["removed_by", "removed_at"]


def _nulls(df: DataFrame, columns: Sequence[str]) -> list:
    types = {"by": df.schema["change_id"].dataType, "at": df.schema["requested_at"].dataType}
    return [F.lit(None).cast(types[c[-2:]]).alias(c) for c in columns]


def row_history(table: DataFrame, changes: DataFrame, key: str = "customer_id") -> DataFrame:
    """Every row that ever was in ``table``, with the changes that added and removed it, and its ``span``.

    ``changes`` has the table's columns, ``change_id``, ``op`` and ``requested_at``; they apply in order of
    ``requested_at``, ties by ``change_id``. Rows there from the start have no ``added_*``, rows never
    removed no ``removed_*``. A NULL key is never deleted.
    """
    change = F.struct("requested_at", "change_id").alias("change")
    ops = changes.withColumn("op", normalized_op("op")).where(F.col("op").isin("insert", "delete"))
    # Each key's changes pass once, latest first, so the next delete is the last one seen.
    later = Window.partitionBy(key).orderBy(F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("change").rowsBetween(Window.unboundedPreceding, -1)
    deleted = F.when(F.col("op") == "delete", F.col("change"))
    keyed = ops.where(F.col(key).isNotNull()).select("*", change)
    inserts = (keyed.withColumn("removed", F.last(deleted, ignorenulls=True).over(later))
               .withColumn("span", F.count(deleted).over(earlier)).where(F.col("op") == "insert"))
    unkeyed = (ops.where(F.col(key).isNull() & (F.col("op") == "insert")).select("*", change)
               .select("*", F.lit(None).cast(inserts.schema["removed"].dataType).alias("removed"),
                       F.lit(0).cast("bigint").alias("span")))
    first_delete = keyed.where(F.col("op") == "delete").groupBy(key).agg(F.min("change").alias("removed"))
    removed = [F.col("removed.change_id").alias("removed_by"), F.col("removed.requested_at").alias("removed_at")]
    start = table.join(first_delete, key, "left").select(
        *table.columns, *_nulls(changes, ADDED), *removed, F.lit(0).cast("bigint").alias("span"))
    added = inserts.unionByName(unkeyed).select(
        *table.columns, F.col("change_id").alias("added_by"), F.col("requested_at").alias("added_at"), *removed, "span")
    return start.unionByName(added)


def rows_at(history: DataFrame, changes: DataFrame, requests: DataFrame, columns: Sequence[str],
            key: str = "customer_id") -> DataFrame:
    """``request_id`` and ``columns`` of the distinct rows each request sees at its ``requested_at``.

    ``history`` comes from ``row_history`` over the same ``changes``. Changes at the very instant of a
    request count as made; a NULL or unknown key sees nothing.
    """
    asked = requests.where(F.col(key).isNotNull()).select("request_id", key, "requested_at")
    deletes = changes.where((normalized_op("op") == "delete") & F.col(key).isNotNull()).select(
        F.lit(None).cast(asked.schema["request_id"].dataType).alias("request_id"), key, "requested_at")
    # Rows of one instant share a frame, so deletes at the instant of a request are counted.
    until = Window.partitionBy(key).orderBy("requested_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (asked.unionByName(deletes)
              .withColumn("span", F.sum(F.when(F.col("request_id").isNull(), 1).otherwise(0)).over(until))
              .where(F.col("request_id").isNotNull()))
    return (placed.join(history, [key, "span"])
            .where(F.col("added_at").isNull() | (F.col("added_at") <= F.col("requested_at")))
            .select("request_id", *columns).distinct())
