"""Orders that arrive more than once: re-sent copies, corrections, and the version that holds now.

Both steps are aggregations that combine inside each task, so an order or a customer that fills a
third of the input reaches the reducers as a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import COURSES, ORDER_COLUMNS

# Of several versions that appeared at one instant, the one with the larger values wins, compared in
# this order; NULL is below every value.
TIE_BREAKERS = ["total", "items", "customer_id", *COURSES]


def order_versions(orders: DataFrame) -> DataFrame:
    """Each distinct combination of the eight order fields, with its first ``received_at`` as ``appeared_at``."""
    return orders.groupBy(*ORDER_COLUMNS).agg(F.min("received_at").alias("appeared_at"))


def settle(orders: DataFrame) -> DataFrame:
    """One row per order: the version that appeared last, how many there were, and when.

    Copies that are sent again later neither add a version nor renew one.
    """
    # Structs compare field by field with NULL lowest, which is the order versions win in.
    latest = F.max(F.struct("appeared_at", *TIE_BREAKERS)).alias("latest")
    return (order_versions(orders).groupBy("order_id")
            .agg(latest, F.count(F.lit(1)).alias("versions"), F.min("appeared_at").alias("first_received_at"))
            .select("order_id", *[F.col(f"latest.{c}").alias(c) for c in ORDER_COLUMNS[1:]], "versions",
                    "first_received_at", F.col("latest.appeared_at").alias("settled_at")))
