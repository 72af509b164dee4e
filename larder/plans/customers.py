"""Customer records: deduplication, dense customer keys and field cleaning.

Every job here takes a Spark session and the folder holding the raw input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import functions as fx
from larder.operators.dedup import first_occurrences
from larder.operators.dense_ids import assign_dense_ids as number_rows
from larder.schemas import DEMOGRAPHIC_FIELDS
from larder.sources import raw

SOURCE_ORDER = ["src_file", "src_pos"]


def distinct_records(profiles: DataFrame) -> DataFrame:
    """One row per distinct demographic record (twelve fields, the source ID included, NULL
    equal to NULL) with the position of its first occurrence in source order."""
    return first_occurrences(profiles, DEMOGRAPHIC_FIELDS, SOURCE_ORDER)


def keyed_records(profiles: DataFrame) -> DataFrame:
    """Distinct records numbered 0..N-1 by first occurrence; the source ID is kept as
    ``source_id`` and the dense key takes the name ``customer_id``."""
    records = distinct_records(profiles).withColumnRenamed("customer_id", "source_id")
    return number_rows(records, "src_file", "src_pos", "customer_id")


def clean(profiles: DataFrame) -> DataFrame:
    """Deduplicate, key and clean demographic records.

    Deduplication runs on the raw text, before cleaning, so two spellings of one phone stay
    two customers. The card provider is relabelled, card numbers of the wrong length become
    NULL and phones are normalized; every other field is kept byte for byte.
    """
    keyed = keyed_records(profiles)
    return keyed.select(
        "customer_id", "address", "city", "credit_card_expires",
        fx.null_invalid_card("credit_card_number").alias("credit_card_number"),
        fx.recode_card_provider("credit_card_provider").alias("credit_card_provider"),
        "credit_card_security_code", "email", "name",
        fx.normalize_phone("phone_number").alias("phone_number"),
        "state", "zip_code")


# Jobs over the raw inputs.

def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(raw.profiles(spark, data_dir))


def assign_dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_records(raw.profiles(spark, data_dir)).select("customer_id", *SOURCE_ORDER)


def _per_row(spark: SparkSession, data_dir: str, name: str, expr) -> DataFrame:
    return raw.profiles(spark, data_dir).select(*SOURCE_ORDER, expr.alias(name))


def recode_card_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "credit_card_provider",
                    fx.recode_card_provider("credit_card_provider"))


def null_invalid_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "credit_card_number",
                    fx.null_invalid_card("credit_card_number"))


def phone_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "extension", fx.phone_extension("phone_number"))


def phone_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "digits", fx.phone_digits("phone_number"))


def normalize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "phone_number", fx.normalize_phone("phone_number"))


def email_is_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_row(spark, data_dir, "is_valid", fx.email_is_valid("email"))
