"""What a manager asks of the settled orders later on: who came back, what was restated, which bills look wrong."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.ranking import count_smaller
from larder.operators.settling import TIE_BREAKERS, order_versions, settle
from larder.operators.stats import SPEND
from larder.plans.etl import EtlRelations
from larder.plans.settled import spent
from larder.session import written
from larder.sources import raw


def retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many of the customers who started in a month ordered again in each later month, and what they spent.

    Orders are totalled per customer and month first, so a customer with a third of all orders is one row a month.
    """
    monthly = (orders.groupBy("customer_id", F.trunc("first_received_at", "MM").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue"))
               .join(customers.select("customer_id"), "customer_id", "left_semi")
               .withColumn("starting_month", F.min("month").over(Window.partitionBy("customer_id"))))
    cohorts = monthly.groupBy("starting_month", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders"), spent("revenue").alias("revenue"))
    # Everyone is active in the month they start in. One row a month in each window.
    started = F.first("active").over(Window.partitionBy("starting_month").orderBy("month"))
    return cohorts.withColumn("customers", started).select(
        "starting_month", "month", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
        "orders", "revenue")


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return retention(settle(rel.orders_raw), rel.customers)


def restatements(orders: DataFrame) -> DataFrame:
    """The revenue of each month as the books of that month and of each later one show it.

    A month's book holds the versions of orders that had appeared by its end. Only what changed from one book
    to the next is totalled, and a book is the sum of the changes up to it, so no order is settled twice.
    """
    month = lambda c: F.trunc(c, "MM")
    standing = (order_versions(orders).groupBy("order_id", month("appeared_at").alias("changed"))
                .agg(F.max(F.struct("appeared_at", *TIE_BREAKERS)).alias("version"))
                .withColumn("version", F.struct(*[F.col(f"version.{c}").alias(c) for c in TIE_BREAKERS])))
    history = Window.partitionBy("order_id").orderBy("changed")  # at most one row a month
    first = F.first("version").over(history)
    steps = standing.select(
        F.first("changed").over(history).alias("month"), "changed",
        F.coalesce("version.total", F.lit(0)).alias("total"), (~F.col("version").eqNullSafe(first)).cast("int").alias("differs"),
        F.lag("version.total").over(history).alias("total_before"),
        F.lag((~F.col("version").eqNullSafe(first)).cast("int")).over(history).alias("differs_before"))
    changes = steps.groupBy("month", "changed").agg(
        F.count(F.when(F.col("differs_before").isNull(), 1)).alias("orders"),
        F.sum(F.col("total") - F.coalesce("total_before", F.lit(0))).alias("revenue"),
        F.sum(F.col("differs") - F.coalesce("differs_before", F.lit(0))).alias("corrected_orders"))
    # A calendar's worth of months, however many orders there are.
    reports = F.array(*[F.lit(row[0]) for row in orders.select(month("received_at")).distinct().collect()])
    books = (changes.withColumn("report_month", F.explode(
                 F.filter(reports.cast("array<date>"), lambda r: r >= F.col("changed"))))
             .groupBy("month", "report_month")
             .agg(F.sum("orders").alias("orders"), spent("revenue").alias("revenue"),
                  F.sum("corrected_orders").alias("corrected_orders")))
    own = F.first("revenue").over(Window.partitionBy("month").orderBy("report_month"))
    return books.select("month", "report_month", "orders", "revenue",
                        (F.col("revenue") - own).cast(SPEND).alias("restated"), "corrected_orders")


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return restatements(raw.orders(spark, data_dir))


def outliers(orders: DataFrame) -> DataFrame:
    """Orders whose bill lies more than 1.5 interquartile ranges outside the quartiles of orders with as many items.

    Quartiles are exact. Distinct bills are ranked in ranges side by side, so no number of items, however common,
    is sorted in one task.
    """
    bills = orders.where("items is not null and total is not null").withColumn("bill", F.struct("items", "total"))
    ranks = count_smaller(bills, "bill").select("bill.items", "bill.total", "smaller")
    groups = bills.groupBy("items").agg(F.count(F.lit(1)).alias("n")).join(
        ranks.groupBy("items").agg(F.min("smaller").alias("start")), "items")
    place = F.col("smaller") - F.col("start")

    def at(steps: Column) -> Column:
        """The bill that so many steps up from the smallest lead to."""
        return F.max(F.when(place <= steps, F.col("total")))

    ends, parts = [], []
    for quarter in (1, 3):
        steps = F.lit(quarter) * (F.col("n") - 1)
        below = F.floor(steps / 4)
        ends += [at(below).alias(f"below{quarter}"), at(below + 1).alias(f"above{quarter}")]
        part = (steps % 4).cast("decimal(1,0)")
        # Four times the quartile, which needs no division.
        parts.append(F.col(f"below{quarter}") * (F.lit(4).cast("decimal(1,0)") - part) + F.col(f"above{quarter}") * part)
    first, third = parts
    five, three, eighth = F.lit(Decimal(5)), F.lit(Decimal(3)), F.lit(Decimal("0.125"))
    usual = ranks.join(groups, "items").groupBy("items", "n").agg(*ends).select(
        "items", ((first * five - third * three) * eighth).cast("decimal(24,5)").alias("usual_low"),
        ((third * five - first * three) * eighth).cast("decimal(24,5)").alias("usual_high"))
    return (bills.join(written(usual, "usual-bills"), "items")
            .where((F.col("total") < F.col("usual_low")) | (F.col("total") > F.col("usual_high")))
            .select("order_id", "customer_id", "items", "total", "usual_low", "usual_high"))


def bill_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers(written(settle(raw.orders(spark, data_dir)), "settled"))
