"""The batch ETL: deduplicate and key the inputs, consolidate them, publish four tables.

``EtlRelations`` builds every intermediate relation lazily from the raw inputs, so a job
that needs only part of the chain plans only that part. ``run_etl`` runs the whole chain
once, writing the shared intermediates to its work folder so each later step reads them
instead of recomputing their lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import joins
from larder.operators.dedup import deal, distinct_rows
from larder.plans import customers as customer_plans
from larder.schemas import (CARD_COLUMNS, CONTACT_COLUMNS, ORDER_COLUMNS, STATS_COLUMNS,
                            STATS_MEASURES, WIDE_COLUMNS)
from larder.session import new_work_dir, run_concurrently, written
from larder.sources import raw
from larder.sources.table_store import TableStore

PUBLISHED_TABLES = ["orders", "credit_cards", "customer_info", "customer_stats"]


def dedup_orders(orders: DataFrame) -> DataFrame:
    """Distinct combinations of the eight order fields; landing file and time are ignored."""
    return distinct_rows(orders, ORDER_COLUMNS)


def dedup_stats(stats: DataFrame) -> DataFrame:
    return distinct_rows(stats, STATS_COLUMNS)


def ordering_customers(orders: DataFrame) -> DataFrame:
    """Distinct non-NULL customer keys of ``orders``."""
    return orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


@dataclass
class EtlRelations:
    """The ETL's relations over the raw inputs. An input is opened, and a relation built, on
    first use, so a job needs only the inputs it reads.

    ``columnar`` says that inputs are Parquet files, which pack millions of orders into one task's
    share and know their number of rows; orders are then dealt over more tasks to be compared."""

    open_input: Callable[[str], DataFrame]
    columnar: bool = False

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "EtlRelations":
        return cls(partial(raw.read_input, spark, data_dir), columnar=True)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.open_input(raw.PROFILES)

    @cached_property
    def stats_raw(self) -> DataFrame:
        return self.open_input(raw.STATS)

    @cached_property
    def orders_raw(self) -> DataFrame:
        return self.open_input(raw.ORDERS)

    @cached_property
    def customers(self) -> DataFrame:
        return customer_plans.clean(self.profiles)

    @cached_property
    def stats(self) -> DataFrame:
        return dedup_stats(self.stats_raw)

    @cached_property
    def orders(self) -> DataFrame:
        rows = self.orders_raw.select(*ORDER_COLUMNS)
        return dedup_orders(deal(rows, self.order_rows, "order_id") if self.columnar else rows)

    @cached_property
    def order_rows(self) -> int:
        """The number of raw order rows."""
        return self.orders_raw.count()

    @cached_property
    def order_keys(self) -> DataFrame:
        """Distinct non-NULL customer keys of the orders.

        Deduplicating order rows never removes a key, so the keys come from the raw orders
        with only the key column read, not from the distinct eight-field order rows.
        """
        return ordering_customers(self.orders_raw)

    @cached_property
    def known_orders(self) -> DataFrame:
        """Raw order rows, repeats included, of cleaned customers: enough to count distinct
        orders, and free of the order-sized shuffle that removes repeats."""
        return self.orders_raw.select(*ORDER_COLUMNS).join(
            joins.looked_up(self.customers.select("customer_id")), "customer_id", "left_semi")

    @cached_property
    def customers_stats(self) -> DataFrame:
        return joins.attach_stats(self.customers, self.stats)

    @cached_property
    def wide(self) -> DataFrame:
        """Customers, their distinct statistics rows and their distinct orders."""
        return self.with_orders(self.customers_stats).select(*WIDE_COLUMNS)

    @cached_property
    def tables(self) -> dict[str, DataFrame]:
        """The four tables to publish. Orders come from the wide relation only if that exists already, as
        they need no column of their customers but the key."""
        return {
            "orders": joins.table_orders(self.wide) if "wide" in self.__dict__ else self.published_orders(),
            "credit_cards": joins.table_credit_cards(self.customers),
            "customer_info": joins.table_customer_info(self.customers),
            "customer_stats": joins.table_customer_stats(self.customers_stats),
        }

    def with_orders(self, customer_rows: DataFrame) -> DataFrame:
        """Each of ``customer_rows`` with each distinct order of its customer, or with NULLs if
        there is none. This is the only join of a job that moves the orders."""
        return joins.consolidate(written(customer_rows, "customers"), self.orders,
                                 order_keys=self.order_keys)

    def published_orders(self, columns: Sequence[str] = ()) -> DataFrame:
        """The published orders with customer-level ``columns`` beside them.

        A customer's orders are published once per statistics row. Columns of the statistics
        are joined to each of those rows again, as a reader of the published tables would.
        """
        rows = self.customers_stats.select(
            "customer_id", *[c for c in columns if c not in STATS_MEASURES])
        if set(columns) & set(STATS_MEASURES):
            rows = joins.attach_stats(rows, self.stats)
        return self.with_orders(rows).select(*ORDER_COLUMNS, *columns)

    def countable_orders(self, columns: Sequence[str]) -> DataFrame:
        """Customer-level ``columns`` with the order rows, for counts of distinct values.

        Repeated orders stay, and every customer also has one row without an order, so that
        groups without orders appear; neither changes a distinct count of non-NULL values.
        """
        customers = written(self.customers.select("customer_id", *columns), "customers")
        return joins.orders_and_customers(customers, self.orders_raw.select(*ORDER_COLUMNS))

    def only(self, keys: DataFrame) -> "EtlRelations":
        """The relations of the customers in ``keys`` alone; the rest is dropped before any
        other work on orders."""
        part = EtlRelations(self.open_input)  # few orders are left, so they need no dealing
        part.__dict__.update(
            customers=self.customers.join(keys, "customer_id", "left_semi"),
            orders_raw=self.orders_raw.join(keys, "customer_id", "left_semi"))
        return part

    def materialized(self, work_dir: str,
                     names: tuple[str, ...] = ("customers", "stats", "orders")) -> "EtlRelations":
        """A copy whose relations ``names`` (by default customers, statistics and orders) are
        written once and read back.

        The written tables cut the lineage: a lost executor re-reads them instead of
        re-running deduplication and key assignment.
        """
        frames = {name: getattr(self, name) for name in names}
        run_concurrently({name: (lambda df=df, name=name:
                                 df.write.mode("overwrite").parquet(f"{work_dir}/{name}"))
                          for name, df in frames.items()})
        copy = EtlRelations(self.open_input, self.columnar)
        copy.__dict__.update({name: df.sparkSession.read.parquet(f"{work_dir}/{name}")
                              for name, df in frames.items()})
        if "orders" in frames:  # written orders have the same keys, so the input is not read again
            copy.__dict__["order_keys"] = ordering_customers(copy.orders)
        return copy

    def with_wide_written(self, work_dir: str) -> "EtlRelations":
        """The same relations with the wide one written once, for jobs that read it several
        times: orders are joined a single time."""
        self.wide.write.mode("overwrite").parquet(f"{work_dir}/wide")
        self.__dict__["wide"] = self.wide.sparkSession.read.parquet(f"{work_dir}/wide")
        return self


# Jobs over the raw inputs.

def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).orders


def join_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).customers_stats


def join_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).wide


def split_customers(customers: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Deliver the card part and the contact part of cleaned customers as two tables."""
    customers = written(customers, "customers")
    parts = {"card_part": customers.select(*CARD_COLUMNS),
             "contact_part": customers.select(*CONTACT_COLUMNS)}
    run_concurrently({name: (lambda name=name: store.write(parts[name], name)) for name in parts})
    return store.read("card_part"), store.read("contact_part")


def split_card_columns(spark: SparkSession, data_dir: str,
                       out_root: str | None = None) -> DataFrame:
    """Write the card part and the contact part of the customers; returns the card part."""
    store = TableStore(spark, out_root or new_work_dir(spark, "split"))
    cards, _ = split_customers(EtlRelations.from_dir(spark, data_dir).customers, store)
    return cards


def table_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).published_orders()


def table_credit_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).tables["credit_cards"]


def table_customer_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).tables["customer_info"]


def table_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return EtlRelations.from_dir(spark, data_dir).tables["customer_stats"]


# Publishing.

def publish(tables: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Write each table as a new version (replacing the old one) and count what was written.

    The counts read the committed versions back, so they describe what readers will see.
    """
    run_concurrently({name: (lambda name=name: store.write(tables[name], name))
                      for name in PUBLISHED_TABLES})
    counts = [store.read(name).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in PUBLISHED_TABLES]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def publish_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    root = out_root or new_work_dir(spark, "published")
    relations = EtlRelations.from_dir(spark, data_dir).materialized(f"{root}/_work", ("customers", "stats"))
    return publish(relations.tables, TableStore(spark, f"{root}/tables"))


def table_scan(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Publish the four tables, then read each back whole and count its rows."""
    root = out_root or new_work_dir(spark, "published")
    publish_tables(spark, data_dir, root)
    store = TableStore(spark, f"{root}/tables")
    counts = []
    for name in PUBLISHED_TABLES:
        table = store.read(name)
        # A count alone reads no column; the digest needs the values of all.
        whole = table.observe(f"{name}_scan", F.bit_xor(F.xxhash64(*table.columns)).alias("digest"))
        counts.append(whole.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)


def table_replace_sink(spark: SparkSession, data_dir: str,
                       out_root: str | None = None) -> DataFrame:
    """Write customer info twice under one name; the table read back holds one copy."""
    root = out_root or new_work_dir(spark, "replace")
    store = TableStore(spark, f"{root}/tables")
    info = EtlRelations.from_dir(spark, data_dir).materialized(
        f"{root}/_work", names=("customers",)).tables["customer_info"]
    store.write(info, "customer_info")
    store.write(info, "customer_info")
    return store.read("customer_info")
