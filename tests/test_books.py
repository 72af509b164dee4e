"""Retention, restated revenue, odd bills, erased customers and shareable orders on small rows and small tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from fractions import Fraction

import numpy as np

from larder.operators.settling import settle
from larder.plans import books, privacy
from tests.conftest import rows
from tests.test_settled import NONE, orders

FEBRUARY, MARCH, MAY = date(2023, 2, 1), date(2023, 3, 1), date(2023, 5, 1)


def test_customers_are_followed_from_their_first_month(spark):
    df = orders(spark, (1, 1, 1, NONE, 100, 0), (2, 2, 1, NONE, None, 3), (3, 1, 1, NONE, 50, 90), (4, 3, 1, NONE, 7, 90),
                (5, 9, 1, NONE, 7, 0), (6, None, 1, NONE, 7, 0), (1, 1, 1, NONE, 100, 95))
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint")
    assert sorted(rows(books.retention(settle(df), customers))) == [
        (FEBRUARY, FEBRUARY, 2, 2, 1.0, 2, 100), (FEBRUARY, MAY, 2, 1, 0.5, 1, 50), (MAY, MAY, 1, 1, 1.0, 1, 7)]


def test_corrections_restate_the_months_they_concern(spark):
    # Order 1 is corrected twice in March and back in May; order 2 loses its total; a copy changes nothing.
    df = orders(spark, (1, 1, 1, NONE, 100, 0), (1, 1, 1, NONE, 130, 30), (1, 1, 1, NONE, 150, 31), (1, 1, 2, NONE, 100, 95),
                (2, 1, 1, NONE, 40, 1), (2, 1, 1, NONE, None, 95), (3, None, 1, NONE, None, 33), (1, 1, 1, NONE, 100, 97))
    assert sorted(rows(books.restatements(df))) == [
        (FEBRUARY, FEBRUARY, 2, 140, 0, 0), (FEBRUARY, MARCH, 2, 190, 50, 1), (FEBRUARY, MAY, 2, 100, -40, 2),
        (MARCH, MARCH, 1, 0, 0, 0), (MARCH, MAY, 1, 0, 0, 0)]
    assert books.restatements(df.limit(0)).count() == 0


def test_odd_bills_lie_outside_exact_quartiles(spark):
    draw = np.random.default_rng(8)
    bills = [(int(draw.integers(1, 6)), int(draw.exponential(60)) + 1) for _ in range(600)] + [(9, 5)]
    df = orders(spark, *[(n, 1, items, NONE, total, 0) for n, (items, total) in enumerate(bills)],
                (1000, 1, None, NONE, 10**6, 0), (1001, 1, 3, NONE, None, 0))
    groups, expected = defaultdict(list), set()
    for items, total in sorted(bills):
        groups[items].append(total)

    def quartile(values, quarter):
        place = Fraction(quarter * (len(values) - 1), 4)
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    for n, (items, total) in enumerate(bills):
        first, third = (quartile(groups[items], q) for q in (1, 3))
        low, high = first - Fraction(3, 2) * (third - first), third + Fraction(3, 2) * (third - first)
        if not low <= total <= high:
            expected.add((n, total, low, high))
    got = {(r["order_id"], int(r["total"]), Fraction(r["usual_low"]), Fraction(r["usual_high"]))
           for r in books.outliers(settle(df)).collect()}
    assert got == expected and len(got) > 10


def test_places_are_shown_only_for_a_crowd(spark):
    # Ten people in one area, nine in another and one without an area, and four from elsewhere.
    people = [("OH ", "44101")] * 10 + [("oh", "45202")] * 9 + [("Oh", "")] + [("TX", "73301")] * 3 + [(None, "99")]
    customers = spark.createDataFrame([(n, *p) for n, p in enumerate(people)], "customer_id bigint, state string, zip_code string")
    settled = settle(orders(spark, *[(n, n % len(people), 1, NONE, 5, 0) for n in range(2 * len(people))]))
    shown = defaultdict(set)
    for r in privacy.shareable(settled, customers, "made-up secret").collect():
        shown[r["state"], r["zip_area"]].add(r["customer_token"])
    assert {place: len(tokens) for place, tokens in shown.items()} == {("oh", "441"): 10, ("oh", None): 10}
