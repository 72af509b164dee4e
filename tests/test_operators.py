"""Operators on small tables built here, odd rows included."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators import  joins, linkage, ranking
from larder.operators.dedup import deal, distinct_rows, first_occurrences
from larder.operators.dense_ids import assign_dense_ids
from larder.operators.stats import reconcile_stats, recompute_stats
from larder.plans.customers import clean
from larder.plans.report import average_spend_of, state_spend_per_customer_of, state_summary_of
from larder.schemas import DEMOGRAPHIC_FIELDS
from tests.conftest import rows

PROFILE_COLS = ", ".join(f"{c} string" for c in DEMOGRAPHIC_FIELDS)


def _profiles(spark, records):
    """records: (src_file, src_pos, name, source_id); other fields NULL."""
    data = []
    for src_file, pos, name, source_id in records:
        fields = {c: None for c in DEMOGRAPHIC_FIELDS}
        fields.update(name=name, customer_id=source_id)
        data.append((src_file, pos, "k", *[fields[c] for c in DEMOGRAPHIC_FIELDS]))
    return spark.createDataFrame(
        data, f"src_file string, src_pos long, entry_key string, {PROFILE_COLS}")


def test_dense_ids_follow_first_occurrence(spark):
    profiles = _profiles(spark, [("f1", 0, "B", "1"), ("f1", 1, "A", "2"), ("f1", 2, "B", "1"),
                                 ("f2", 0, "C", "3"), ("f2", 1, "A", "9")])
    got = sorted(rows(clean(profiles).select("customer_id", "name")))
    # B first, A second; the later B takes no key; A with another source ID is a new record.
    assert got == [(0, "B"), (1, "A"), (2, "C"), (3, "A")]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 50)), min_size=1, max_size=60,
                unique=True),
       st.integers(1, 7), st.integers(1, 4))
def test_dense_ids_are_gapless_under_any_split(spark, positions, parts, bucket_exp):
    df = spark.createDataFrame([(f"file-{f}", p) for f, p in positions],
                               "src_file string, src_pos long").repartition(parts)
    got = rows(assign_dense_ids(df, bucket_size=2 ** bucket_exp))
    expected = sorted(positions)
    assert sorted(k for k, _, _ in got) == list(range(len(positions)))
    by_key = {k: (int(f.split("-")[1]), p) for k, f, p in got}
    assert [by_key[k] for k in range(len(positions))] == expected


def test_first_occurrences_treat_null_as_equal(spark):
    df = spark.createDataFrame([(None, "x", 3), (None, "x", 1), ("a", None, 2)],
                               "a string, b string, pos long")
    got = sorted(rows(first_occurrences(df, ["a", "b"], ["pos"])), key=str)
    assert got == sorted([(None, "x", 1), ("a", None, 2)], key=str)


def test_distinct_rows_is_idempotent(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a long, b string")
    once = distinct_rows(df)
    assert sorted(rows(once), key=str) == sorted(rows(distinct_rows(once)), key=str)
    assert once.count() == 2


def test_consolidate_multiplies_by_statistics_rows(spark):
    customers = spark.createDataFrame([(0, "A"), (1, "B")], "customer_id long, name string")
    stats = spark.createDataFrame([(0, 1, 1, Decimal("10.00")), (0, 2, 2, Decimal("20.00"))],
                                  "customer_id long, total_orders long, total_items long, "
                                  "total_spent decimal(18,2)")
    orders = spark.createDataFrame([(10, 0), (11, 0), (12, 0), (13, 7), (14, None)],
                                   "order_id long, customer_id long")
    wide = joins.consolidate(joins.attach_stats(customers, stats), orders)
    got = rows(wide)
    assert len(got) == 7  # six for customer 0, one placeholder for customer 1
    assert sorted(r[-1] for r in got if r[0] == 1) == [None]


def test_report_view_equals_chained_left_joins(spark):
    orders = spark.createDataFrame([(1, 0), (2, 0), (3, 5), (4, 9)],
                                   "order_id long, customer_id long")
    info = spark.createDataFrame([(0, "A"), (0, "A2"), (9, "Z")], "customer_id long, name string")
    stats = spark.createDataFrame([(0, 3), (5, 1), (5, 2)], "customer_id long, total_orders long")
    cards = spark.createDataFrame([(0, "v"), (5, "m")], "customer_id long, card string")
    chained = (orders.join(info, "customer_id", "left").join(stats, "customer_id", "left")
               .join(cards, "customer_id", "left"))
    combined = orders.join(joins.customer_dimension(info, stats, cards), "customer_id", "left")
    cols = chained.columns
    assert sorted(rows(chained), key=str) == sorted(rows(combined.select(*cols)), key=str)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 8)),
                          st.one_of(st.none(), st.integers(0, 5))), max_size=25),
       st.dictionaries(st.integers(0, 5), st.sampled_from(["NY", "CA", None]), max_size=6))
def test_countable_orders_give_the_counts_of_the_full_join(spark, orders, states):
    orders_df = spark.createDataFrame(orders, "order_id long, customer_id long")
    customers = spark.createDataFrame(list(states.items()), "customer_id long, state string")
    full = joins.consolidate(customers, orders_df.distinct())
    countable = joins.orders_and_customers(customers, orders_df)
    for value in ("order_id", "customer_id"):
        assert sorted(rows(ranking.count_distinct_by(countable, "state", value))) == \
            sorted(rows(ranking.count_distinct_by(full, "state", value)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["NY", "CA", None]),
                          st.one_of(st.none(), st.integers(0, 6)),
                          st.one_of(st.none(), st.integers(0, 3)),
                          st.one_of(st.none(), st.sampled_from([Decimal("1.50"),
                                                                 Decimal("2.25")]))),
                max_size=30))
def test_state_summaries_match_brute_force(spark, data):
    view = spark.createDataFrame(
        data, "state string, order_id long, customer_id long, total decimal(18,2)")
    expected = {}
    for state in {r[0] for r in data if r[0] is not None}:
        mine = [r for r in data if r[0] == state]
        bills = {(o, t) for _, o, _, t in mine if o is not None and t is not None}
        customers = {c for _, _, c, _ in mine if c is not None}
        ordering = {c for _, o, c, _ in mine if c is not None and o is not None}
        spend = sum(t for _, t in bills) if bills else None
        expected[state] = (len({o for _, o, _, _ in mine if o is not None}), len(customers),
                           len(ordering), spend)
    summary = {r[0]: tuple(r[1:]) for r in rows(state_summary_of(view))}
    assert summary == {k: (v[0], v[1], v[3]) for k, v in expected.items()}
    per_customer = {r[0]: tuple(r[1:]) for r in rows(state_spend_per_customer_of(view))}
    for state, (_, customers, ordering, spend) in expected.items():
        got = per_customer[state]
        assert got[:3] == (customers, ordering, spend)
        total = float(spend or 0)
        assert got[3] == (total / customers if customers else None)
        assert got[4] == (total / ordering if ordering else None)
    assert set(per_customer) == set(expected)


def test_top_groups_ties_and_nulls(spark):
    data = [(f"s{i:02d}", i) for i in range(12)] + [(None, 100), (None, 101)]
    df = spark.createDataFrame(data, "state string, order_id long")
    top = rows(ranking.top_groups(df, "state", "order_id"))
    assert [r[0] for r in top] == [f"s{i:02d}" for i in range(10)]
    assert [r[2] for r in top] == list(range(1, 11))


def test_bottom_groups_count_zero(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", 3)],
                               "state string, order_id long")
    got = rows(ranking.top_groups(df, "state", "order_id", 10, ascending=True))
    assert got == [("b", 0, 1), ("c", 1, 2), ("a", 2, 3)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]),
                          st.sampled_from(["x", "y", None]),
                          st.one_of(st.none(), st.integers(0, 6)),
                          st.integers(0, 4)), max_size=40),
       st.integers(1, 4))
def test_rankings_together_equal_rankings_apart(spark, data, k):
    df = spark.createDataFrame(data, "state string, dish string, order_id long, customer_id long")
    specs = {"by_orders": ("state", "order_id"), "by_customers": ("state", "customer_id"),
             "dishes": ("dish", "order_id")}
    together = ranking.top_groups_together(df, specs, k, {"bottom": "by_orders"})
    got = sorted(rows(together), key=lambda r: (r[0], r[1]))
    expected = []
    for name, (key, value) in specs.items():
        expected += [(name, r, g, n) for g, n, r in rows(ranking.top_groups(df, key, value, k))]
    expected += [("bottom", r, g, n) for g, n, r in
                 rows(ranking.top_groups(df, "state", "order_id", k, ascending=True))]
    assert got == sorted(expected, key=lambda r: (r[0], r[1]))


def test_average_spend_per_row_and_per_customer(spark):
    view = spark.createDataFrame([(0, Decimal("100")), (1, Decimal("400")), (1, Decimal("400"))],
                                 "customer_id long, total_spent decimal(18,2)")
    assert rows(average_spend_of(view)) == [(300.0,)]
    assert rows(average_spend_of(view.distinct())) == [(250.0,)]


def test_recompute_and_reconcile(spark):
    customers = spark.createDataFrame([(0,), (1,), (2,)], "customer_id long")
    orders = spark.createDataFrame(
        [(1, 0, 2, Decimal("10")), (1, 0, 3, Decimal("11")), (2, 1, None, None), (3, 8, 1, None)],
        "order_id long, customer_id long, items long, total decimal(18,2)")
    computed = recompute_stats(orders, customers)
    assert sorted(rows(computed)) == [(0, 1, 5, Decimal("21.00")), (1, 1, 0, Decimal("0.00"))]
    supplied = spark.createDataFrame(
        [(0, 1, 5, Decimal("21.00")), (1, 1, None, Decimal("0")), (2, 1, 1, Decimal("1")),
         (2, 2, 1, Decimal("1")), (7, 1, 1, Decimal("1"))],
        "customer_id long, total_orders long, total_items long, total_spent decimal(18,2)")
    got = {r[0]: (r[1], r[-1]) for r in rows(reconcile_stats(supplied, computed, customers))}
    assert got == {0: (1, "match"), 1: (1, "mismatch"), 2: (2, "conflict"),
                   7: (1, "unknown_customer")}


def _union_find(n, pairs):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(i) for i in range(n)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_connected_components_match_union_find(spark, pairs):
    nodes = spark.createDataFrame([(i,) for i in range(30)], "node long")
    edges = spark.createDataFrame(pairs or [(0, 0)], "src long, dst long")
    got = dict(rows(linkage.connected_components(nodes, edges)))
    expected = _union_find(30, pairs)
    assert [got[i] for i in range(30)] == expected


def test_cluster_links_by_shared_keys(spark):
    # Names and emails are made up for the test.
    df = spark.createDataFrame([
        (0, " Ann@X.io", "Ann", "1111"), (1, "ann@x.io", "Ann B", None),
        (2, None, "Bo", "1111"), (3, "", "Cy", None), (4, "", "Di", None),
    ], "customer_id long, email string, name string, card string")
    email = F.lower(F.trim("email"))
    keys = [F.when(email != "", email), F.col("card")]
    got = dict(rows(linkage.cluster(df, "customer_id", keys)))
    assert got == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4}


def test_long_chain_forms_one_component(spark):
    order = [(i * 7919) % 1009 for i in range(1009)]
    nodes = spark.createDataFrame([(n,) for n in order], "node bigint")
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    assert {r["component"] for r in linkage.connected_components(nodes, edges).collect()} == {0}


def test_tasks_that_compare_orders_stay_small_as_the_table_grows(spark):
    df = spark.range(10).withColumnRenamed("id", "order_id")
    tasks = {n: deal(df, n, "order_id").rdd.getNumPartitions() for n in (10, 3_000_000, 200_000_000, 10**9)}
    assert tasks == {10: 1, 3_000_000: 31, 200_000_000: 200, 10**9: 501}


def test_counts_of_dealt_rows_equal_a_plain_count(spark):
    data = [("a", "x", 1), ("a", "x", 1), ("a", None, 2), ("b", "y", None), ("b", "x", None), (None, "x", 3), ("a", "y", 3)]
    df = spark.createDataFrame(data, "state string, dish string, order_id bigint")
    for key in ("state", "dish"):
        assert sorted(rows(ranking.count_distinct_by(df, key, "order_id", rows=10**6))) == \
            sorted(rows(ranking.count_distinct_by(df, key, "order_id")))
    dealt = ranking.count_distinct_by(df, "state", "order_id", rows=10**6)
    before_shuffle = dealt._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1]
    assert "HashAggregate" not in before_shuffle  # nothing holds whole inputs before rows are dealt
