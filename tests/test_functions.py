"""Edge cases of the cleaning and validation expressions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder import functions as fx

# All phone numbers, emails and card numbers below are made up for the tests.
PHONES = [
    ("202.555.0143", "(202) 555-0143"),
    ("+1-202-555-0143", "+1 (202) 555-0143"),
    ("44 202 555 0143", "+44 (202) 555-0143"),
    ("001-202-555-0143x12", "+001 (202) 555-0143 x 12"),
    ("(202)555-0143x345", "(202) 555-0143 x 345"),
    ("555-0143", "5550143"),
    ("555-0143x9", "5550143 x 9"),
    ("12345678901234", "12345678901234"),
    ("2025550143x", "(202) 555-0143"),
    ("2025550143X12", "+20 (255) 501-4312"),
    ("2025550143 ext. 7", "(202) 555-0143 x t. 7"),
    ("2025550143x1x2", "(202) 555-0143 x 1x2"),
    ("(202) 555-0143 x 345", "(202) 555-0143 x  345"),
    ("x12", " x 12"),
    ("n/a", ""),
    ("", ""),
    ("２０２.555.0143", "(２０２) 555-0143"),
    (None, None),
]


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_normalize_phone_table(spark):
    got = _one(spark, [p for p, _ in PHONES], fx.normalize_phone)
    assert got == [want for _, want in PHONES]


def test_phone_extension_and_digits(spark):
    values = ["2025550143 ext. 7", "2025550143x1x2", "2025550143X12", "n/a", None, "x"]
    assert _one(spark, values, fx.phone_extension) == ["t. 7", "1x2", "", "", "", ""]
    assert _one(spark, values, fx.phone_digits) == ["2025550143", "2025550143", "202555014312",
                                                    "", None, ""]


def test_extension_stops_at_line_break(spark):
    assert _one(spark, ["202x1\nx2", "x\nab"], fx.phone_extension) == ["1", ""]


def test_normalize_phone_is_not_idempotent(spark):
    once = _one(spark, ["(202)555-0143x345"], fx.normalize_phone)
    twice = _one(spark, once, fx.normalize_phone)
    assert once == ["(202) 555-0143 x 345"] and twice == ["(202) 555-0143 x  345"]


@pytest.mark.parametrize("email,valid", [
    ("a@example.com", True), ("a b@@example.com", True), ("a@mail.example.c", True),
    ("a@example.c", False), ("a@example", False), ("@example.com", False), ("", False),
    ("a@example.com\n", False), ("a\rb@example.com", True), (None, None),
])
def test_email_is_valid(spark, email, valid):
    assert _one(spark, [email], fx.email_is_valid) == [valid]


def test_recode_card_provider(spark):
    got = _one(spark, ["VISA 13 digit", "visa 13 digit", "VISA 13 digit ", None, "Maestro"],
               fx.recode_card_provider)
    assert got == ["VISA 16 digit", "visa 13 digit", "VISA 13 digit ", None, "Maestro"]


def test_null_invalid_card(spark):
    values = ["1" * 14, "1" * 15, "1" * 16, "1" * 17, "a" * 15, "1111-2222-3333-4444", None,
              "é" * 15]
    assert _one(spark, values, fx.null_invalid_card) == [
        None, "1" * 15, "1" * 16, None, "a" * 15, None, None, "é" * 15]


def test_whole_dollars_rounds_halves_to_even(spark):
    got = _one(spark, [2.5, 3.5, -2.5, 2.4999, None], fx.whole_dollars, "double")
    assert got == [2, 4, -2, 2, None]


def test_only_the_first_of_several_extensions_is_cut(spark):
    assert _one(spark, ["202x1\n555x2", "x1", "202x\n5", "12 x"], fx.phone_digits) == ["2025552", "", "2025", "12"]
