"""Customers' privacy: erase those who asked for it, and share orders in which nobody can be singled out."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.changes import apply_changes
from larder.operators.settling import settle
from larder.plans.audits import write_review_files
from larder.plans.etl import EtlRelations, publish
from larder.schemas import COURSES
from larder.session import new_work_dir, written
from larder.sources import raw
from larder.sources.table_store import TableStore

CROWD = 10  # customers who must share a place before it is shown


def erase(relations: EtlRelations, changes: DataFrame, root: str) -> DataFrame:
    """Publish all tables and review files without the customers whose info ``changes`` deleted for good.

    Their orders stay, without a customer. Returns ``customer_id, orders, cards, statistics``: what each erased
    customer had. Tables go to ``root/tables``, review files to ``root/review``. What is written on the way, and
    earlier versions of the tables, still name the erased customers; the storage's retention has to remove those.
    """
    store = TableStore(changes.sparkSession, f"{root}/tables")
    tables = dict(relations.tables)
    tables["customer_info"] = written(apply_changes(tables["customer_info"], changes), "info")
    # Written, so that the orders of one frequent customer are spread over tasks when joined to it.
    erased = written(relations.customers.select("customer_id")
                     .join(tables["customer_info"], "customer_id", "left_anti"), "erased")
    flagged = written(tables["orders"].join(erased.withColumn("_erased", F.lit(True)), "customer_id", "left"), "orders")
    gone = F.coalesce("_erased", F.lit(False))
    report = {"orders": flagged.where(gone & F.col("order_id").isNotNull()),
              "cards": tables["credit_cards"].join(erased, "customer_id", "left_semi"),
              "statistics": tables["customer_stats"].join(erased, "customer_id", "left_semi")}
    tables["orders"] = (flagged.where(~gone | F.col("order_id").isNotNull())
                        .withColumn("customer_id", F.when(~gone, F.col("customer_id")))
                        .select(*tables["orders"].columns))
    for name in ("credit_cards", "customer_stats"):
        tables[name] = tables[name].join(erased, "customer_id", "left_anti")
    publish(tables, store)
    write_review_files(relations.customers.join(erased, "customer_id", "left_anti"), f"{root}/review")
    counts = [rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)) for name, rows in report.items()]
    return reduce(lambda a, b: a.join(b, "customer_id", "left"), counts, erased).fillna(0, list(report))


def erase_deleted_customers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or new_work_dir(spark, "erased")
    relations = EtlRelations.from_dir(spark, data_dir).materialized(f"{root}/_work")
    return erase(relations, raw.info_changes(spark, data_dir), root)


def shareable(orders: DataFrame, customers: DataFrame, secret: str) -> DataFrame:
    """Settled ``orders`` with a token for the customer, and as much of the place as ``CROWD`` customers share.

    That is the state with the first three characters of the zip code, else the state, else nothing. Customers
    who could be singled out even then are left out. Only who knows ``secret`` can tell whose token it is;
    it is part of the query plan, so keep Spark's event log as safe as the secret.
    """
    state, area = F.lower(F.trim("state")), F.substring("zip_code", 1, 3)
    ordering = written(customers.select("customer_id", F.coalesce(state, F.lit("")).alias("state"),
                                        F.coalesce(area, F.lit("")).alias("zip_area"))
                       .join(orders.select("customer_id"), "customer_id", "left_semi"), "ordering-customers")
    places = written(ordering.groupBy("state", "zip_area").agg(F.count(F.lit(1)).alias("n")), "places")
    both = (F.col("state") != "") & (F.col("zip_area") != "") & (F.col("n") >= CROWD)
    states = places.where(~both & (F.col("state") != "")).groupBy("state").agg(F.sum("n").alias("others"))
    shown = places.join(states, "state", "left").select(
        "state", "zip_area", "n", F.when(both, 2).when(F.col("others") >= CROWD, 1).otherwise(0).alias("parts"))
    shown = written(shown, "shown-places")
    rest = shown.where("parts = 0").agg(F.sum("n")).first()[0] or 0
    people = (ordering.join(shown.where(F.lit(rest >= CROWD) | (F.col("parts") > 0)), ["state", "zip_area"])
              .select("customer_id", F.when(F.col("parts") > 0, F.col("state")).alias("state"),
                      F.when(F.col("parts") > 1, F.col("zip_area")).alias("zip_area")))
    # Tokens are made last, so that no written table pairs them with customers.
    token = F.sha2(F.concat_ws(":", F.lit(secret), "customer_id"), 256)
    return orders.join(written(people, "shown-people"), "customer_id").select(
        token.alias("customer_token"), "state", "zip_area", F.trunc("first_received_at", "MM").alias("order_month"), "items", *COURSES,
        "total")


def shareable_orders(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Orders for analysts outside. Without a ``secret``, a new one is made and forgotten, so tokens differ
    between runs and nobody can trace them."""
    rel = EtlRelations.from_dir(spark, data_dir)
    return shareable(written(settle(rel.orders_raw), "settled"), rel.customers, secret or secrets.token_hex(32))
