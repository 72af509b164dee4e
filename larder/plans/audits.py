"""Audit and review jobs: NULL profiles, email validity, extremes, ranges, duplicates,
orphans, and the client review sets of customers with missing data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import functions as fx
from larder.operators import audits
from larder.plans.etl import EtlRelations, dedup_orders
from larder.schemas import DEMOGRAPHIC_FIELDS, ORDER_COLUMNS, STATS_COLUMNS
from larder.session import new_work_dir, run_concurrently, written
from larder.sources import raw
from larder.sources.csv_files import read_csv_as_text, write_csv

# Landing files carry the day they were written in their path, as YYYY-MM-DD.
LANDING_DAY_PATTERN = r"(\d{4}-\d{2}-\d{2})"

# Expected ranges of an order: 1 to 10 items and a bill of 100 to 1000 dollars, inclusive.
ORDER_BOUNDS = {"items": (1, 10), "total": (100, 1000)}

# Review sets: the cleaned customers missing each of these fields.
REVIEW_FIELDS = {"card": "credit_card_number", "address": "address", "email": "email",
                 "phone": "phone_number"}

EXTREME_COLUMNS = ["order_id", "customer_id", "items", "total"]


def audit_null_profile(rel: EtlRelations) -> DataFrame:
    return (audits.null_profile(rel.stats, "stats")
            .unionByName(audits.null_profile(rel.orders, "orders"))
            .unionByName(audits.null_profile(rel.customers, "customers")))


def audit_email_validity(rel: EtlRelations) -> DataFrame:
    return audits.validity_summary(rel.customers, "email", fx.email_is_valid("email"))


def audit_extremes(rel: EtlRelations, column: str) -> DataFrame:
    return audits.extremes(rel.orders, column, EXTREME_COLUMNS, 5, EXTREME_COLUMNS)


def audit_ranges(rel: EtlRelations) -> DataFrame:
    return audits.out_of_range(rel.orders, ORDER_BOUNDS, EXTREME_COLUMNS)


def review_sets(customers: DataFrame) -> dict[str, DataFrame]:
    return {label: audits.missing(customers, column) for label, column in REVIEW_FIELDS.items()}


def write_review_files(customers: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the four review sets as headed CSV folders ``<out_dir>/<label>``, replacing
    earlier ones; the customer key leads in every file."""
    sets = review_sets(customers)
    paths = {label: f"{out_dir}/{label}" for label in sets}
    run_concurrently({label: (lambda rows=rows, path=paths[label]: write_csv(rows, path))
                      for label, rows in sets.items()})
    return paths


def read_review_keys(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    parts = [read_csv_as_text(spark, path)
             .select(F.lit(label).alias("review"), F.col("customer_id").cast("long"))
             for label, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Jobs over the raw inputs.

def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_null_profile(EtlRelations.from_dir(spark, data_dir))


def email_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_email_validity(EtlRelations.from_dir(spark, data_dir))


def extremes_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_extremes(EtlRelations.from_dir(spark, data_dir), "items")


def extremes_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_extremes(EtlRelations.from_dir(spark, data_dir), "total")


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ranges(EtlRelations.from_dir(spark, data_dir))


def _review(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return review_sets(EtlRelations.from_dir(spark, data_dir).customers)[label]


def review_missing_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review(spark, data_dir, "card")


def review_missing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review(spark, data_dir, "address")


def review_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review(spark, data_dir, "email")


def review_missing_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return _review(spark, data_dir, "phone")


def export_review_files(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Write the four review folders; returns ``review, customer_id`` read back from them."""
    out = out_dir or new_work_dir(spark, "review")
    customers = EtlRelations.from_dir(spark, data_dir).materialized(
        f"{out}/_work", names=("customers",)).customers
    return read_review_keys(spark, write_review_files(customers, out))


def review_csv_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the missing-phone review set as CSV and read it back as text, byte for byte."""
    out = out_dir or new_work_dir(spark, "review-phone")
    path = f"{out}/phone"
    write_csv(review_missing_phone(spark, data_dir), path)
    return read_csv_as_text(spark, path)


def orphan_orders_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders whose customer key is NULL or names no cleaned customer.

    The unknown keys are found first and written, so that only their orders are shuffled.
    """
    rel = EtlRelations.from_dir(spark, data_dir)
    unknown = written(rel.order_keys.join(rel.customers.select("customer_id"), "customer_id", "left_anti"),
                      "unknown-customers")
    orders = rel.orders_raw.select(*ORDER_COLUMNS)
    orphans = orders.join(unknown, "customer_id", "left_semi").select(*ORDER_COLUMNS)
    return dedup_orders(orphans.unionByName(orders.where(F.col("customer_id").isNull())))


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = EtlRelations.from_dir(spark, data_dir)
    return rel.customers.join(rel.order_keys, "customer_id", "left_anti") \
        .select("customer_id", "name", "state")


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return (audits.duplicate_counts(raw.profiles(spark, data_dir), "guest_profiles",
                                    DEMOGRAPHIC_FIELDS)
            .unionByName(audits.duplicate_counts(raw.orders(spark, data_dir), "meal_orders",
                                                 ORDER_COLUMNS))
            .unionByName(audits.duplicate_counts(raw.stats(spark, data_dir), "guest_stats",
                                                 STATS_COLUMNS)))


def late_landings(orders: DataFrame) -> DataFrame:
    """Landed order rows whose landing file is dated after the day they were received.

    ``landed_on`` is the first YYYY-MM-DD date in the file path; rows whose path has no
    valid date are not judged. ``delay_days`` is the number of days between receipt and landing.
    """
    landed_on = F.try_to_date(F.regexp_extract("src_file", LANDING_DAY_PATTERN, 1),
                              "yyyy-MM-dd")
    received_on = F.to_date("received_at")
    return (orders.select("order_id", "customer_id", "src_file", "received_at",
                          landed_on.alias("landed_on"))
            .where(F.col("landed_on") > received_on)
            .withColumn("delay_days", F.datediff("landed_on", received_on).cast("long")))


def late_landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_landings(raw.orders(spark, data_dir))
