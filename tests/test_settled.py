"""Settled orders, histories and merged customers on small rows with expected results written by hand."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from larder.operators.history import row_history, rows_at
from larder.operators.ranking import count_smaller
from larder.operators.settling import settle
from larder.operators.stats import reconcile_snapshots
from larder.plans import insights, settled
from larder.schemas import ORDERS_SCHEMA
from tests.conftest import rows

START = datetime(2023, 2, 1)
ORDERS = ("order_id bigint, customer_id bigint, items bigint, aperitifs string, appetizers string, entrees string, "
          "desserts string, total decimal(18,2), received_at timestamp_ntz, src_file string")
INFO = "customer_id bigint, name string"


def orders(spark, *entries):
    """Order rows from (order, customer, items, dishes, total, days after the start)."""
    return spark.createDataFrame(
        [(o, c, i, *d, None if t is None else Decimal(t), START + timedelta(days=n), f"day{n:03}")
         for o, c, i, d, t, n in entries], ORDERS)


NONE = (None,) * 4


def test_the_last_version_wins_and_copies_renew_nothing(spark):
    df = orders(spark, (1, 7, 2, NONE, 100, 0), (1, 7, 3, NONE, 150, 2), (1, 7, 2, NONE, 100, 9),
                (2, 7, 1, NONE, None, 1), (2, 7, None, NONE, 5, 1), (2, 8, None, NONE, 5, 1))
    got = {r["order_id"]: r for r in settle(df).collect()}
    assert (got[1]["items"], got[1]["versions"], got[1]["settled_at"]) == (3, 2, START + timedelta(days=2))
    assert got[1]["first_received_at"] == START
    # At one instant the larger total wins, NULL being lowest, then items, then the customer.
    assert (got[2]["total"], got[2]["customer_id"], got[2]["versions"]) == (5, 8, 3)


def test_a_missing_month_is_no_previous_month(spark):
    df = orders(spark, (1, 1, 1, NONE, 100, 0), (2, 1, 1, NONE, 150, 30), (3, 1, 1, NONE, None, 100), (4, -5, 1, NONE, 9, 101))
    customers = spark.createDataFrame([(1, "OH")], "customer_id bigint, state string")
    got = {(r["month"], r["level"]): tuple(r)[3:] for r in settled.revenue_trend(settle(df), customers).collect()}
    assert got == {(date(2023, 2, 1), "all"): (1, 100, None, None), (date(2023, 2, 1), "state"): (1, 100, None, None),
                   (date(2023, 3, 1), "all"): (1, 150, 100, 0.5), (date(2023, 3, 1), "state"): (1, 150, 100, 0.5),
                   (date(2023, 5, 1), "all"): (2, 9, None, None), (date(2023, 5, 1), "state"): (1, 0, None, None)}


def test_smaller_rows_are_counted_over_many_ranges(spark):
    values = np.random.default_rng(4).integers(0, 300, 2000).tolist() + [7] * 1000
    got = dict(rows(count_smaller(spark.createDataFrame([(v,) for v in values], "v int"), "v")))
    assert got == {v: sum(w < v for w in values) for v in set(values)}
    assert count_smaller(spark.createDataFrame([], "v int"), "v").count() == 0


def test_dishes_pair_by_name_not_by_spelling(spark):
    df = orders(spark, (1, 1, 1, ("Kir", None, "Crêpe ", None), 1, 0), (2, 1, 1, ("kir", " ", "crêpe", None), 1, 0),
                (3, 1, 1, ("kir", None, "steak", None), 1, 0), (4, 1, 1, ("port", None, "steak", None), 1, 0))
    got = {(r["dish_a"], r["dish_b"]): (r["orders"], r["lift"]) for r in settled.pairings(settle(df)).collect()}
    assert got == {("kir", "crêpe"): (2, pytest.approx(2 * 4 / (3 * 2))), ("kir", "steak"): (1, pytest.approx(4 / 6)),
                   ("port", "steak"): (1, pytest.approx(2.0))}


def test_new_rows_are_credited_to_the_first_file(spark):
    df = orders(spark, (1, 1, 1, NONE, 100, 0), (1, 1, 1, NONE, 100, 3), (2, None, 11, NONE, 100, 3), (3, 9, 1, NONE, None, 3))
    customers = spark.createDataFrame([(1,)], "customer_id bigint")
    assert sorted(rows(settled.file_scores(df, customers))) == [("day000", 1, 1, 0, 0, 0, 0), ("day003", 3, 2, 1, 2, 1, 1)]


def test_history_dates_every_row_and_answers_as_of_a_moment(spark):
    table = spark.createDataFrame([(1, "start"), (None, "nobody")], INFO)
    at = lambda n: START + timedelta(hours=n)
    changes = spark.createDataFrame(
        [(10, " INSERT", 1, "a", at(1)), (11, "delete", 1, None, at(2)), (12, "insert", 1, "b", at(2)),
         (13, "delete ", 1, None, at(5)), (14, "insert", None, "n", at(1)), (15, "delete", None, None, at(9)),
         (16, "rename", 1, "x", at(1))],
        "change_id bigint, op string, customer_id bigint, name string, requested_at timestamp_ntz")
    history = row_history(table, changes)
    assert {(r["name"], r["added_by"], r["removed_by"]) for r in history.collect()} == {
        ("start", None, 11), ("nobody", None, None), ("a", 10, 11), ("b", 12, 13), ("n", 14, None)}
    asked = spark.createDataFrame([(n, 1, at(n)) for n in (0, 1, 2, 4, 5)] + [(8, None, at(1)), (9, 3, at(1))],
                                  "request_id bigint, customer_id bigint, requested_at timestamp_ntz")
    got = rows_at(history, changes, asked, ["customer_id", "name"])
    assert sorted(rows(got)) == [(0, 1, "start"), (1, 1, "a"), (1, 1, "start"), (2, 1, "b"), (4, 1, "b")]


def test_snapshots_are_compared_with_the_orders_before_them(spark):
    df = orders(spark, (1, 1, 2, NONE, 100, 0), (1, 1, 3, NONE, 100, 4), (2, 1, 1, NONE, 50, 6))
    early, late = START + timedelta(days=2), START + timedelta(days=6)
    snapshots = spark.createDataFrame(
        [(1, early, 1, 2, Decimal(100)), (1, late, 1, 9, Decimal(200)), (2, late, 0, 0, Decimal(0)),
         (2, early, 0, 0, None), (9, late, 1, 1, Decimal(1))],
        "customer_id bigint, snapshot_at timestamp_ntz, total_orders bigint, total_items bigint, total_spent decimal(18,2)")
    customers = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    got = {(r[0], r[1]): tuple(r)[2:] for r in reconcile_snapshots(snapshots, df, customers).collect()}
    assert got == {(1, early): (1, 1, 2, 100, 1, "match"), (1, late): (1, 1, 5, 200, 1, "mismatch"),
                   (2, late): (1, 0, 0, 0, 0, "match"), (2, early): (1, 0, 0, 0, 0, "mismatch"),
                   (9, late): (1, None, None, None, None, "unknown_customer")}


def test_merged_customers_keep_the_best_fields(spark):
    columns = "customer_id bigint, name string, email string, phone_number string, address string, city string, state string, zip_code string"
    people = spark.createDataFrame(
        [(3, " ", None, "1", None, "x", "OH", "1"), (5, "Ann", "a@b.co", None, "1 Main", None, "NY", None),
         (8, None, None, None, "", "z", None, None)], columns)
    keys = spark.createDataFrame([(3, 3), (5, 3), (8, 8)], "customer_id bigint, cluster_id bigint")
    bought = spark.createDataFrame([(1, 5, 1, *NONE, Decimal(7)), (2, 3, 1, *NONE, None), (3, 99, 1, *NONE, Decimal(1))], ORDERS_SCHEMA)
    assert sorted(rows(insights.merge_customers(people, keys, bought))) == [
        (3, 2, "Ann", "1", "1 Main", None, "NY", None, "a@b.co", 2, 7), (8, 1, None, None, "", "z", None, None, None, 0, 0)]
