"""Jobs over settled orders: every order once, in the version that holds now.

Sums over the raw orders count each correction as an order of its own; these jobs do not.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.operators.ranking import count_smaller
from larder.operators.settling import settle
from larder.operators.stats import SPEND
from larder.plans.etl import EtlRelations
from larder.schemas import COURSES, ORDER_COLUMNS
from larder.session import run_concurrently, written
from larder.sources import raw

SCORES = 5  # customers are scored from 1 to this
PLAUSIBLE_ITEMS = (1, 10)
PLAUSIBLE_TOTAL = (100, 1000)


def spent(total: str = "total"):
    """The sum of bills, NULLs skipped and 0.00 if there is nothing to add."""
    return F.coalesce(F.sum(total), F.lit(0)).cast(SPEND)


def settle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle corrections and re-sent copies into one current version of every order."""
    return settle(raw.orders(spark, data_dir))


def revenue_trend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue per month of first receipt, over all and per state, against the month before.

    Orders are totalled per customer and month before customers' states are looked up, so a customer with a
    tenth of all orders is one row a month in that join.
    """
    monthly = written(orders.groupBy("customer_id", F.trunc("first_received_at", "MM").alias("month"))
                      .agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("revenue")), "monthly")
    states = customers.where(F.col("state").isNotNull()).select("customer_id", "state")
    levels = (monthly.select("month", F.lit("all").alias("level"), F.lit("").alias("state"), "orders", "revenue")
              .unionByName(monthly.join(states, "customer_id")
                           .select("month", F.lit("state").alias("level"), "state", "orders", "revenue")))
    totals = levels.groupBy("month", "level", "state").agg(F.sum("orders").alias("orders"),
                                                           spent("revenue").alias("revenue"))
    # One row a month in each window. The row before may be older than the month before.
    by_month = Window.partitionBy("level", "state").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    compared = totals.withColumn("previous_revenue", F.when(follows, F.lag("revenue").over(by_month)))
    return compared.withColumn("change", F.when(
        F.col("previous_revenue") > 0,
        F.col("revenue").cast("double") / F.col("previous_revenue").cast("double") - 1))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return revenue_trend(settle(rel.orders_raw), rel.customers)


def value_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on how recently, how often and for how much they ordered.

    A score is the share of ordering customers with a smaller value, in fifths; equal values score alike.
    """
    measures = {"recency_score": "last_order_at", "orders_score": "orders", "spend_score": "spend"}
    scored = written(
        orders.groupBy("customer_id").agg(F.max("first_received_at").alias("last_order_at"),
                                          F.count(F.lit(1)).alias("orders"), spent().alias("spend"))
        .join(customers.select("customer_id"), "customer_id", "left_semi"), "customer-values")
    total = scored.count()
    ranks = run_concurrently({m: (lambda m=m: count_smaller(scored, m)) for m in measures.values()})
    for name, measure in measures.items():
        score = (1 + F.floor(F.lit(SCORES) * F.col("smaller") / F.lit(max(total, 1)))).cast("bigint")
        scored = scored.join(ranks[measure].select(measure, score.alias(name)), measure)
    return scored.select("customer_id", *measures.values(), *measures)


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return value_scores(settle(rel.orders_raw), rel.customers)


@F.pandas_udf(T.StringType())
def composed(names: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), which Spark has no function for."""
    return names.map(lambda name: unicodedata.normalize("NFC", name), na_action="ignore")


def pairings(orders: DataFrame) -> DataFrame:
    """How often two dishes of different courses share an order, and how that compares with chance.

    An order gives at most one pair for each two courses, so pairs are read off its row, never joined.
    Equal meals are counted first; spellings are conformed on what is left.
    """
    meals = orders.groupBy(*COURSES).agg(F.count(F.lit(1)).alias("orders"))
    dish = lambda c: F.trim(composed(F.lower(F.col(c))))
    named = meals.select("orders", *[dish(c).alias(c) for c in COURSES])
    named = named.select("orders", *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in COURSES])
    pair = lambda a, b: F.struct(F.lit(a).alias("course_a"), F.col(a).alias("dish_a"),
                                 F.lit(b).alias("course_b"), F.col(b).alias("dish_b"))
    pairs = (named.select("orders", F.explode(F.array(*[pair(a, b) for a, b in combinations(COURSES, 2)])).alias("p"))
             .where("p.dish_a is not null and p.dish_b is not null")
             .groupBy("p").agg(F.sum("orders").alias("orders")).select("p.*", "orders"))
    pairs = written(pairs, "dish-pairs")
    courses = ["course_a", "course_b"]
    for name, keys in (("both", courses), ("with_a", [*courses, "dish_a"]), ("with_b", [*courses, "dish_b"])):
        pairs = pairs.join(pairs.groupBy(*keys).agg(F.sum("orders").cast("double").alias(name)), keys)
    return pairs.select("course_a", "dish_a", "course_b", "dish_b", "orders",
                        (F.col("orders") * F.col("both") / (F.col("with_a") * F.col("with_b"))).alias("lift"))


def dish_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairings(settle(raw.orders(spark, data_dir)))


def file_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per landing file: rows, rows not seen in an earlier file, NULLs, unknown customers, implausible values."""
    number = lambda condition: F.sum(F.when(condition, 1).otherwise(0))
    implausible = ~F.col("items").between(*PLAUSIBLE_ITEMS) | ~F.col("total").between(*PLAUSIBLE_TOTAL)
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ("customer_id", "items", "total")])
    # Rows are counted per file and customer before customers are looked up.
    counts = orders.groupBy("src_file", "customer_id").agg(
        F.count(F.lit(1)).alias("rows"), number(missing).alias("nulls"), number(implausible).alias("implausible"))
    known = customers.select("customer_id", F.lit(True).alias("known"))
    unknown = F.col("customer_id").isNotNull() & F.col("known").isNull()
    files = counts.join(known, "customer_id", "left").groupBy("src_file").agg(
        F.sum("rows").alias("file_rows"), F.sum("nulls").alias("null_rows"),
        F.sum(F.when(unknown, F.col("rows")).otherwise(0)).alias("unknown_customer_rows"),
        F.sum("implausible").alias("out_of_range_rows"))
    new = (orders.groupBy(*ORDER_COLUMNS).agg(F.min("src_file").alias("src_file"))
           .groupBy("src_file").agg(F.count(F.lit(1)).alias("new_rows")))
    return files.join(new, "src_file", "left").fillna(0, ["new_rows"]).select(
        "src_file", "file_rows", "new_rows", (F.col("file_rows") - F.col("new_rows")).alias("repeated_rows"),
        "null_rows", "unknown_customer_rows", "out_of_range_rows")


def landing_file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return file_scores(rel.orders_raw, rel.customers)
