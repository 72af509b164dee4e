"""The ETL's relations: inputs opened on first use, one order join that splits the hot key, and
changes that can be replayed."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from larder.operators.linkage import star_edges
from larder.plans import audits, etl, report
from larder.plans.etl import EtlRelations
from larder.schemas import DEMOGRAPHIC_FIELDS, ORDERS_SCHEMA, STATS_SCHEMA
from tests.conftest import rows

SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
    # A key can only be split between map tasks, so the small test table needs several of them.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_settings(spark):
    before = {key: spark.conf.get(key, None) for key in SKEW_SETTINGS}
    for key, value in SKEW_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _final_plan(df) -> str:
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.toString()


@pytest.mark.parametrize("job", [etl.join_customer_orders, report.report_view])
def test_the_house_account_is_split_over_tasks(spark, sf_medium, skew_settings, job):
    assert "skew=true" in _final_plan(job(spark, sf_medium))


@pytest.mark.parametrize("job", [report.state_spend_per_customer, report.top_entrees,
                                 report.top_appetizers, report.orders_per_state,
                                 report.bottom_states_by_orders, report.top_states_by_orders,
                                 etl.table_orders])
def test_orders_are_not_sorted_to_find_their_customers(spark, sf_small, skew_settings, job):
    assert "ShuffledHashJoin" in _final_plan(job(spark, sf_small))


def test_written_orders_are_not_read_from_the_input_again(spark, sf_small, tmp_path):
    relations = EtlRelations.from_dir(spark, sf_small).materialized(str(tmp_path))
    assert relations.wide.count() > 0
    assert "orders_raw" not in relations.__dict__


def test_a_common_link_key_is_split_over_tasks(spark, skew_settings):
    # A third of the rows share one key.
    people = spark.range(60_000).repartition(16).withColumn(
        "key", F.when(F.col("id") % 3 == 0, "common").otherwise(F.col("id").cast("string")))
    assert "skew=true" in _final_plan(star_edges(people, "id", F.col("key")))


def test_jobs_open_only_the_inputs_they_read(spark, sf_small, tmp_path):
    shutil.copy(f"{sf_small}/meal_orders.parquet", tmp_path)
    assert etl.dedup_rows(spark, str(tmp_path)).count() > 0
    assert audits.extremes_total(spark, str(tmp_path)).count() > 0


def test_state_ranking_by_customers_reads_no_orders(spark, sf_small, tmp_path):
    shutil.copy(f"{sf_small}/guest_profiles.parquet", tmp_path)
    assert report.top_states_by_customers(spark, str(tmp_path)).count() == 10


def test_mean_spend_equals_the_mean_over_the_view(spark, sf_small):
    direct = rows(report.average_spend(spark, sf_small))
    assert direct == rows(report.average_spend_of(report.report_view(spark, sf_small)))


def _write_inputs(spark, folder, customers: int, orders: list[tuple[int, int | None]]) -> str:
    """Made-up customers 0 to ``customers`` - 1 without statistics, and orders (``order_id, customer_id``)."""
    fields = ", ".join(f"cast(id as string) as {c}" for c in DEMOGRAPHIC_FIELDS)
    tables = {
        "guest_profiles": spark.range(customers).selectExpr(*fields.split(", "), "'a' as src_file", "id as src_pos"),
        "guest_stats": spark.createDataFrame([], STATS_SCHEMA),
        "meal_orders": spark.createDataFrame([(o, c, 1, None, None, "Soup", None, None) for o, c in orders],
                                             ORDERS_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_orders_of_known_customers_stay_where_they_are(spark, tmp_path):
    data = _write_inputs(spark, tmp_path, 5_000, [(n, n) for n in range(5_000)] + [(7_000, 6_000)] * 2 + [(7_001, None)])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        orphans = audits.orphan_orders_audit(spark, data)
        assert sorted(r["order_id"] for r in orphans.collect()) == [7_000, 7_001]
        assert "SortMergeJoin" not in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_orders_are_dealt_by_id_before_they_are_compared(spark, sf_small):
    orders = EtlRelations.from_dir(spark, sf_small).orders
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[1]


def test_the_report_moves_only_the_columns_that_it_reads(spark, sf_small, tmp_path, monkeypatch):
    moved = {}
    for module in (etl, report):
        monkeypatch.setattr(module, "written", lambda df, label, keep=module.written: moved.update({label: df.columns}) or keep(df, label))
    full = report.report_rows(report.report_view(spark, sf_small), EtlRelations.from_dir(spark, sf_small).tables["customer_info"])
    moved.clear()
    short = report.report_end_to_end(spark, sf_small, str(tmp_path))
    assert moved == {"customers": ["customer_id"], "dimension": ["customer_id", "state", "total_spent"]}
    assert sorted(map(str, rows(short))) == sorted(map(str, rows(full)))
