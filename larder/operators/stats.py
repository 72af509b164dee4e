"""Customer statistics recomputed from orders, and their reconciliation with supplied ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.settling import order_versions

SPEND = "decimal(28,2)"
# Statistics come in whole deliveries, so there are few dates; each adds a comparison per order.
MAX_SNAPSHOTS = 1000


def recompute_stats(orders: DataFrame, customers: DataFrame,
                    key: str = "customer_id") -> DataFrame:
    """Per customer with orders: distinct orders, summed items and summed bills.

    NULL items or bills are skipped (a customer whose values are all NULL gets 0). Orders are
    totalled first, combined inside each task, so a customer with a tenth of all orders is a few
    rows in the shuffle; only then are unknown customers dropped.
    """
    totals = orders.groupBy(key).agg(
        F.count_distinct("order_id").cast("long").alias("total_orders"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("long").alias("total_items"),
        F.coalesce(F.sum("total"), F.lit(0)).cast(SPEND).alias("total_spent"))
    return totals.join(customers.select(key), key, "left_semi")


def reconcile_stats(supplied: DataFrame, computed: DataFrame, customers: DataFrame,
                    key: str = "customer_id") -> DataFrame:
    """Classify every key of ``customers`` or ``supplied`` (distinct rows).

    Status, the first that holds: 'unknown_customer', 'missing' (no supplied row),
    'conflict' (several), 'match' (all three measures equal the computed ones; NULL never
    equals), else 'mismatch'. Computed values are 0 for customers without orders and NULL
    for keys that are no customer.
    """
    per_key = (supplied.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("supplied_rows"),
        F.max("total_orders").alias("_s_orders"),
        F.max("total_items").alias("_s_items"),
        F.max("total_spent").alias("_s_spent")))
    known = customers.select(key, F.lit(True).alias("_customer"))
    keyed = known.join(per_key, key, "full_outer")
    with_computed = keyed.join(computed, key, "left")
    is_customer = F.coalesce(F.col("_customer"), F.lit(False))

    def zero_or_null(c, zero):
        return F.when(is_customer, F.coalesce(F.col(c), zero))

    out = with_computed.select(
        key,
        F.coalesce(F.col("supplied_rows"), F.lit(0)).cast("long").alias("supplied_rows"),
        zero_or_null("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        zero_or_null("total_items", F.lit(0)).cast("long").alias("total_items"),
        zero_or_null("total_spent", F.lit(0)).cast(SPEND).alias("total_spent"),
        is_customer.alias("_customer"), "_s_orders", "_s_items", "_s_spent")
    equal = (F.coalesce(F.col("_s_orders") == F.col("total_orders"), F.lit(False))
             & F.coalesce(F.col("_s_items") == F.col("total_items"), F.lit(False))
             & F.coalesce(F.col("_s_spent") == F.col("total_spent"), F.lit(False)))
    status = (F.when(~F.col("_customer"), "unknown_customer")
              .when(F.col("supplied_rows") == 0, "missing")
              .when(F.col("supplied_rows") > 1, "conflict")
              .when(equal, "match")
              .otherwise("mismatch"))
    return out.select(key, "supplied_rows", "total_orders", "total_items", "total_spent",
                      status.alias("status"))


def reconcile_snapshots(snapshots: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare dated statistics with the orders received before each date.

    ``snapshots`` has ``customer_id, snapshot_at`` and the three measures. Orders are totalled once per customer and
    stretch of time between two dates, so the house account's orders are added up in parts and meet a
    snapshot as a few rows. An order's corrections add to items and spend, but it counts once. Raises
    ``ValueError`` for more than ``MAX_SNAPSHOTS`` dates.
    """
    dates = [r[0] for r in snapshots.select("snapshot_at").distinct().orderBy("snapshot_at").limit(MAX_SNAPSHOTS + 1).collect()]
    if len(dates) > MAX_SNAPSHOTS:
        raise ValueError(f"more than {MAX_SNAPSHOTS} snapshot dates")
    date_type = snapshots.schema["snapshot_at"].dataType
    passed = lambda moment: reduce(lambda a, b: a + b, [
        F.when(F.lit(d).cast(date_type) <= moment, 1).otherwise(0) for d in dates], F.lit(0))
    dated = (order_versions(orders).where(F.col("customer_id").isNotNull())
             .withColumn("stretch", passed(F.col("appeared_at"))))
    per_order = dated.groupBy("customer_id", "order_id").agg(F.min("stretch").alias("stretch"))
    parts = (dated.groupBy("customer_id", "stretch").agg(F.sum("items").alias("items"), F.sum("total").alias("total"))
             .withColumn("orders", F.lit(0).cast("bigint"))
             .unionByName(per_order.groupBy("customer_id", "stretch").agg(F.count(F.lit(1)).alias("orders")),
                          allowMissingColumns=True)
             .groupBy("customer_id", "stretch").agg(*[F.sum(c).alias(c) for c in ("orders", "items", "total")]))

    measures = ["total_orders", "total_items", "total_spent"]
    supplied = (snapshots.select("customer_id", "snapshot_at", *measures).distinct()
                .groupBy("customer_id", "snapshot_at").agg(
                    F.count(F.lit(1)).alias("supplied_rows"), *[F.max(m).alias(f"_{m}") for m in measures]))
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    # Orders of the stretches up to a date came before it.
    before = F.col("stretch") < passed(F.col("snapshot_at"))
    add = lambda c, when: F.coalesce(F.sum(F.when(when, F.col(c))), F.lit(0))
    compared = (supplied.join(known, "customer_id", "left").join(parts, "customer_id", "left")
                .groupBy("customer_id", "snapshot_at", "supplied_rows", "_known", *[f"_{m}" for m in measures])
                .agg(add("orders", before).alias("total_orders"), add("items", before).alias("total_items"),
                     add("total", before).cast(SPEND).alias("total_spent"), add("orders", ~before).alias("later_orders")))
    equal = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"_{m}") == F.col(m), F.lit(False)) for m in measures])
    status = (F.when(F.col("_known").isNull(), "unknown_customer").when(F.col("supplied_rows") > 1, "conflict")
              .when(equal, "match").otherwise("mismatch"))
    return compared.select("customer_id", "snapshot_at", "supplied_rows",
                           *[F.when(F.col("_known"), F.col(c)).alias(c) for c in (*measures, "later_orders")],
                           status.alias("status"))
