"""Statistics checks, duplicate-person linkage and approximate counts over the ETL's data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import functions as fx
from larder.operators.approx import approx_distinct_by, frequent_values
from larder.operators.linkage import cluster
from larder.operators.settling import settle
from larder.operators.stats import SPEND, reconcile_snapshots, reconcile_stats, recompute_stats
from larder.plans.etl import EtlRelations
from larder.plans.report import orders_by_state
from larder.schemas import COURSES, ORDER_COLUMNS
from larder.session import new_work_dir
from larder.sources import raw
from larder.sources.table_store import TableStore

# Dishes reported as frequent: a share of at least 5% of their course's non-NULL rows.
FREQUENT_DISH_SHARE = 0.05

# Phone digits shorter than this are too weak to link two customers.
MIN_LINK_PHONE_DIGITS = 7


def recompute_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return recompute_stats(rel.orders, rel.customers)


def reconcile_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return reconcile_stats(rel.stats, recompute_stats(rel.orders, rel.customers), rel.customers)


def link_keys(customers: DataFrame) -> list:
    """The three ways two customers are linked: email, card number, phone digits with name."""
    email = fx.trimmed_lower("email")
    digits = fx.phone_digits("phone_number")
    name = fx.trimmed_lower("name")
    return [
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.col("credit_card_number").isNotNull(),
               F.concat(F.lit("card:"), F.col("credit_card_number"))),
        F.when((F.length(digits) >= MIN_LINK_PHONE_DIGITS) & F.col("name").isNotNull(),
               F.concat(F.lit("phone:"), digits, F.lit("\u0000"), name)),
    ]


def link_customers(customers: DataFrame) -> DataFrame:
    return cluster(customers, "customer_id", link_keys(customers), "cluster_id")


def link_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return link_customers(EtlRelations.from_dir(spark, data_dir).customers)


def merge_customers(customers: DataFrame, merged_keys: DataFrame, orders: DataFrame) -> DataFrame:
    """One record per cluster of ``merged_keys`` (``customer_id, cluster_id``), with all its members' orders.

    Name, email and phone each come from the smallest member that has one. The address fields stay
    together: all from the smallest member with an address, or the smallest of all.
    """
    filled = lambda c: F.coalesce(F.trim(F.col(c)) != "", F.lit(False))
    smallest = lambda columns, when: F.min(F.when(when, F.struct("customer_id", *columns)))
    address = ["address", "city", "state", "zip_code"]
    contacts = ["name", "email", "phone_number"]
    people = customers.join(merged_keys, "customer_id").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("members"), *[smallest([c], filled(c)).alias(c) for c in contacts],
        F.coalesce(smallest(address, filled("address")), smallest(address, F.lit(True))).alias("place"))
    # Totals per customer first: the house account joins as one row.
    bought = (orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("spend"))
              .join(merged_keys, "customer_id").groupBy("cluster_id")
              .agg(F.sum("orders").alias("orders"), F.sum("spend").alias("spend")))
    return people.join(bought, "cluster_id", "left").select(
        F.col("cluster_id").alias("customer_id"), "members", *[F.col(f"{c}.{c}").alias(c) for c in ("name", "phone_number")],
        *[F.col(f"place.{c}").alias(c) for c in address], "email.email", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spend", F.lit(0)).cast(SPEND).alias("spend"))


def merge_duplicate_customers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Merge customers that are probably one person. The map from every customer key to its merged key is
    published as ``merged_keys``."""
    store = TableStore(spark, out_root or new_work_dir(spark, "merged"))
    relations = EtlRelations.from_dir(spark, data_dir).materialized(f"{store.root}/_work", ("customers",))
    store.write(link_customers(relations.customers), "merged_keys")
    return merge_customers(relations.customers, store.read("merged_keys"), settle(relations.orders_raw))


def reconcile_stats_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dated statistics delivery against the orders received before it."""
    rel = EtlRelations.from_dir(spark, data_dir)
    return reconcile_snapshots(raw.stats_snapshots(spark, data_dir), rel.orders_raw, rel.customers)


def approx_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_by(orders_by_state(EtlRelations.from_dir(spark, data_dir)), "state",
                              "order_id")


def approx_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_by(EtlRelations.from_dir(spark, data_dir).customers, "state",
                              "customer_id")


def approx_top_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = EtlRelations.from_dir(spark, data_dir).orders
    return frequent_values(orders, COURSES, FREQUENT_DISH_SHARE)


def first_receipts(orders: DataFrame) -> DataFrame:
    """Each distinct order (eight fields) with the day it was first received."""
    return (orders.groupBy(*ORDER_COLUMNS).agg(F.min("received_at").alias("first_received"))
            .withColumn("day", F.to_date("first_received")))


def daily_volume(orders: DataFrame) -> DataFrame:
    """Per day of first receipt: distinct orders, distinct customers and their bills' sum.

    Re-sent copies count on the day their first copy arrived; corrections of an order are
    separate distinct orders and each adds its bill.
    """
    firsts = first_receipts(orders)
    return firsts.groupBy("day").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total").alias("spend"))


def daily_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_volume(raw.orders(spark, data_dir))
