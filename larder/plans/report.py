"""The report: the view over the published tables, the mean spend and the rankings.

Every ranking counts distinct orders or customers, so repeated view rows never change a
result, and a ranking over the raw inputs joins only what it counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import functions as fx
from larder.operators import joins
from larder.operators.dedup import deal
from larder.operators.ranking import (count_distinct_by, rank_groups, top_groups,
                                      top_groups_per_column, top_groups_together)
from larder.plans.etl import EtlRelations, publish, written
from larder.schemas import (CARD_COLUMNS, COURSES, INFO_COLUMNS, ORDER_COLUMNS,
                            REPORT_VIEW_COLUMNS, STATS_MEASURES)
from larder.session import new_work_dir
from larder.sources.table_store import TableStore

TOP_K = 10


def view_of(tables: dict[str, DataFrame], columns: Sequence[str] = REPORT_VIEW_COLUMNS) -> DataFrame:
    """The report view over published tables; the customer-level ones are combined first.

    The view has every row whatever its ``columns`` are; others are neither moved nor written."""
    dimension = joins.customer_dimension(
        tables["customer_info"], tables["customer_stats"], tables["credit_cards"])
    kept = [c for c in dimension.columns if c == "customer_id" or c in columns]
    return joins.report_view(tables["orders"], written(dimension.select(*kept), "dimension"), columns=columns)


def average_spend_of(view: DataFrame) -> DataFrame:
    """Mean ``total_spent`` over view rows (a customer weighs by its rows), NULLs skipped:
    the exact decimal sum divided by the count."""
    return view.agg((F.sum("total_spent").cast("double") / F.count("total_spent"))
                    .alias("avg_spent"))


def average_spend_from(rel: EtlRelations) -> DataFrame:
    """``average_spend_of`` the report view, without building the view.

    A customer with s statistics rows and o distinct orders has each of its statistics rows
    s * max(o, 1) times in the view. Orders are counted per customer first, so the joins are
    between relations of one row per customer.
    """
    orders = rel.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"))
    spends = rel.stats.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("total_spent").alias("_spent"),
        F.count("total_spent").alias("_spends"))
    times = F.col("_rows") * F.greatest(F.coalesce("_orders", F.lit(0)), F.lit(1))
    per_customer = (spends.join(rel.customers.select("customer_id"), "customer_id")
                    .join(orders, "customer_id", "left").withColumn("_times", times))
    return per_customer.agg(
        (F.sum(F.col("_spent") * F.col("_times").cast("decimal(18,0)")).cast("double")
         / F.sum(F.col("_spends") * F.col("_times"))).alias("avg_spent"))


def top_customer_ids(view: DataFrame, k: int = TOP_K) -> DataFrame:
    return top_groups(view, "customer_id", "order_id", k)


def top_customers_from(rel: EtlRelations, k: int = TOP_K) -> DataFrame:
    """``top_customer_ids`` of the report view: orders are counted per key before unknown keys
    drop out, and customers without orders count 0."""
    counts = count_distinct_by(rel.orders_raw, "customer_id", "order_id")
    known = (rel.customers.select("customer_id").join(counts, "customer_id", "left")
             .withColumn("n", F.coalesce("n", F.lit(0))))
    return rank_groups(known, "customer_id", k).select("customer_id", "n", "rank")


def top_customer_rows(rel: EtlRelations, k: int = TOP_K) -> DataFrame:
    """View rows of the top customers, repeats kept, with the customer's number of distinct
    orders. Only those k customers' orders are joined."""
    top = written(top_customers_from(rel, k), "top")
    # At most k keys, so broadcasting them is safe at any scale.
    part = rel.only(F.broadcast(top.select("customer_id")))
    columns = ["name", "email", "phone_number"]
    # The view repeats a customer's rows once per statistics row, twice over.
    customers = joins.attach_stats(part.customers_stats.select("customer_id", *columns),
                                   part.stats).select("customer_id", *columns)
    return (part.with_orders(customers)
            .join(F.broadcast(top.withColumnRenamed("n", "unique_orders_count")), "customer_id")
            .select("customer_id", "unique_orders_count", *columns, "order_id"))


def contacts_of(top: DataFrame, info: DataFrame) -> DataFrame:
    """The top customers with their contact fields; of several info rows the least one wins,
    which is what the row with the smallest order gives, as orders pair with every info row."""
    first = F.min(F.struct("name", "email", "phone_number")).alias("_first")
    found = top.join(info.select("customer_id", "name", "email", "phone_number"),
                     "customer_id", "left")
    return (found.groupBy("rank", "customer_id", F.col("n").alias("unique_orders_count"))
            .agg(first)
            .select("rank", "customer_id", "_first.name", "_first.email", "_first.phone_number",
                    "unique_orders_count"))


# Kinds of value a view row offers to the per-state summaries.
ORDER_OFFER, CUSTOMER_OFFER, BILL_OFFER, ORDERING_CUSTOMER_OFFER = 0, 1, 2, 3


def _state_offers(view: DataFrame) -> DataFrame:
    """Distinct ``state, kind, id, amount`` offers of the view rows with a state.

    Each row offers its order, its customer, its (order, bill) pair and, when it has an
    order, its customer as an ordering one. Deduplicating the offers once replaces one
    distinct aggregation per measure, so the view is read once for every measure; repeats
    collapse inside each task before the shuffle.
    """
    amount_type = view.schema["total"].dataType
    no_amount = F.lit(None).cast(amount_type)
    has_order = F.col("order_id").isNotNull()
    has_bill = has_order & F.col("total").isNotNull()
    def offer(kind: int, value: Column, amount: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("id"), amount.alias("amount"))

    offers = F.inline(F.array(
        offer(ORDER_OFFER, F.col("order_id"), no_amount),
        offer(CUSTOMER_OFFER, F.col("customer_id"), no_amount),
        offer(BILL_OFFER, F.when(has_bill, F.col("order_id")), F.when(has_bill, F.col("total"))),
        offer(ORDERING_CUSTOMER_OFFER, F.when(has_order, F.col("customer_id")), no_amount)))
    # Offers without a value stay (one per state and kind after the distinct), so a state
    # whose rows have no order and no customer still appears, with zero counts.
    return view.where(F.col("state").isNotNull()).select("state", offers).distinct()


def _count_offers(kind: int) -> Column:
    return F.count(F.when(F.col("kind") == kind, F.col("id")))


def state_summary_of(view: DataFrame) -> DataFrame:
    """Per state: distinct orders, distinct customers, and spend over distinct (order, bill);
    spend is NULL for a state without a bill."""
    return (_state_offers(view).groupBy("state")
            .agg(_count_offers(ORDER_OFFER).alias("orders"),
                 _count_offers(CUSTOMER_OFFER).alias("customers"),
                 F.sum(F.when(F.col("kind") == BILL_OFFER, F.col("amount"))).alias("spend")))


def state_spend_per_customer_of(view: DataFrame) -> DataFrame:
    """Per state: customers, customers with at least one order, spend over distinct
    (order, bill) pairs as in ``state_summary_of``, and the spend per customer two ways.

    ``spend_per_customer`` divides by every customer of the state, so customers without
    orders count as spending nothing; ``spend_per_ordering_customer`` divides by those with
    orders only and is NULL for a state without any. One pass over the view, combined
    map-side, so a state holding a third of the rows still reaches its reducer pre-counted.
    """
    sums = (_state_offers(view).groupBy("state")
            .agg(_count_offers(CUSTOMER_OFFER).alias("customers"),
                 _count_offers(ORDERING_CUSTOMER_OFFER).alias("ordering_customers"),
                 F.sum(F.when(F.col("kind") == BILL_OFFER, F.col("amount"))).alias("spend")))
    spend = F.coalesce(F.col("spend"), F.lit(0)).cast("double")
    return sums.select("state", "customers", "ordering_customers", "spend",
                       F.when(F.col("customers") > 0, spend / F.col("customers"))
                       .alias("spend_per_customer"),
                       F.when(F.col("ordering_customers") > 0,
                              spend / F.col("ordering_customers"))
                       .alias("spend_per_ordering_customer"))


# The string-keyed rankings of the report, each a (key column, counted column) pair; they
# are counted together in one pass over the view.
TEXT_RANKINGS = {
    "top_states_by_orders": ("state", "order_id"),
    "top_states_by_customers": ("state", "customer_id"),
    **{f"top_{course}": (course, "order_id") for course in COURSES},
}
# Bottom rankings reuse the counts of a top ranking.
REVERSED_RANKINGS = {"bottom_states_by_orders": "top_states_by_orders"}


def report_rows(view: DataFrame, info: DataFrame, k: int = TOP_K) -> DataFrame:
    """The whole report as one result: ``report, rank, label, value``.

    The mean spend reads one column; the seven state and dish rankings come from one
    aggregation over the view; the customer ranking keeps its numeric key order and is
    joined to the contact fields of its k customers only.
    """
    average = average_spend_of(view).select(F.lit("average_spend").alias("report"),
                                            F.lit(1).cast("long").alias("rank"),
                                            F.lit(None).cast("string").alias("label"),
                                            F.col("avg_spent").alias("value"))
    text = top_groups_together(view, TEXT_RANKINGS, k, REVERSED_RANKINGS, "order_id", view.count()).select(
        F.col("ranking").alias("report"), "rank", F.col("key").alias("label"),
        F.col("n").cast("double").alias("value"))
    contacts = contacts_of(top_customer_ids(view, k), info).select(
        F.lit("top_customer_contacts").alias("report"), "rank",
        F.col("customer_id").cast("string").alias("label"),
        F.col("unique_orders_count").cast("double").alias("value"))
    return average.unionByName(text).unionByName(contacts)


# Jobs over the raw inputs. Each joins orders once, or not at all where its result allows.

def _relations(spark: SparkSession, data_dir: str) -> EtlRelations:
    return EtlRelations.from_dir(spark, data_dir)


def orders_by_state(rel: EtlRelations) -> DataFrame:
    """Rows to count orders or customers of a state from."""
    return rel.countable_orders(["state"])


def _dealt_orders_by_state(rel: EtlRelations) -> DataFrame:
    """``orders_by_state`` in small tasks: each row makes several offers, and a task holds all that differ."""
    rows = orders_by_state(rel).select("state", "customer_id", "order_id", "total")
    return deal(rows, rel.order_rows, "order_id", "customer_id")


def report_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations(spark, data_dir).published_orders(REPORT_VIEW_COLUMNS[len(ORDER_COLUMNS):])


def join_orders_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations(spark, data_dir).published_orders(INFO_COLUMNS[1:])


def join_orders_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations(spark, data_dir).published_orders(INFO_COLUMNS[1:] + STATS_MEASURES)


def join_orders_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return _relations(spark, data_dir).published_orders(CARD_COLUMNS[1:])


def average_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_spend_from(_relations(spark, data_dir))


def average_spend_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_spend(spark, data_dir).select(
        fx.whole_dollars("avg_spent").alias("avg_spent_rounded"))


def average_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ``total_spent`` with each customer statistics row counted once."""
    return average_spend_of(_relations(spark, data_dir).tables["customer_stats"])


def orders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = _relations(spark, data_dir)
    return count_distinct_by(orders_by_state(rel), "state", "order_id", rows=rel.order_rows)


def top_states_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_groups(orders_per_state(spark, data_dir), "state", TOP_K)


def bottom_states_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_groups(orders_per_state(spark, data_dir), "state", TOP_K, ascending=True)


def top_states_by_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer is in the view by construction, so orders are not read."""
    return top_groups(_relations(spark, data_dir).customers, "state", "customer_id", TOP_K)


def _top_dishes(spark: SparkSession, data_dir: str, course: str) -> DataFrame:
    rel = _relations(spark, data_dir)
    return top_groups(rel.known_orders, course, "order_id", TOP_K, rows=rel.order_rows)


def top_aperitifs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_dishes(spark, data_dir, "aperitifs")


def top_appetizers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_dishes(spark, data_dir, "appetizers")


def top_entrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_dishes(spark, data_dir, "entrees")


def top_desserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _top_dishes(spark, data_dir, "desserts")


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customers_from(_relations(spark, data_dir))


def semi_join_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customer_rows(_relations(spark, data_dir)).select("customer_id", "order_id")


def join_top_customer_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customer_rows(_relations(spark, data_dir))


def top_customer_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = _relations(spark, data_dir)
    return contacts_of(top_customers_from(rel), rel.customers)


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_customer_contacts(spark, data_dir).select(
        "customer_id", "unique_orders_count", "name", "email", "phone_number")


def top_dishes_all_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    rel = _relations(spark, data_dir)
    return top_groups_per_column(rel.known_orders, COURSES, "order_id", TOP_K, rows=rel.order_rows)


def state_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_summary_of(_dealt_orders_by_state(_relations(spark, data_dir)))


def state_spend_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_spend_per_customer_of(_dealt_orders_by_state(_relations(spark, data_dir)))


def report_end_to_end(spark: SparkSession, data_dir: str,
                      out_root: str | None = None) -> DataFrame:
    """Publish the four tables, then run the whole report on the tables read back."""
    root = out_root or new_work_dir(spark, "report")
    store = TableStore(spark, f"{root}/tables")
    relations = EtlRelations.from_dir(spark, data_dir).materialized(f"{root}/_work", ("customers", "stats"))
    publish(relations.tables, store)
    return report_from_store(store, work_dir=f"{root}/_work")


# The view columns the report reads.
REPORT_COLUMNS = ["order_id", "customer_id", "state", *COURSES, "total_spent"]


def report_from_store(store: TableStore, k: int = TOP_K,
                      work_dir: str | None = None) -> DataFrame:
    """The report over the published tables.

    With ``work_dir`` the view (only the columns the report reads) is joined once and
    written there, and the nine parts read it instead of each repeating the joins.
    """
    tables = {name: store.read(name) for name in
              ("orders", "customer_info", "customer_stats", "credit_cards")}
    view = view_of(tables, REPORT_COLUMNS)
    if work_dir:
        spark = view.sparkSession
        view.write.mode("overwrite").parquet(f"{work_dir}/view")
        view = spark.read.parquet(f"{work_dir}/view")
    return report_rows(view, tables["customer_info"], k)
