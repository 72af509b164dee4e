"""Consolidation joins, the published-table projections and the report's view.

Orders are the large, skewed side (one house account can hold a large share of them). The
joins are written so that the order side is always the one Spark's adaptive skew handling is
allowed to split: inner joins, or outer joins that preserve the order side. Spark splits a hot
key only where both sides come straight from a shuffle, so callers write the customer side first
when it is itself a join on the customer key.

A task looks its orders up among its share of the customers (``looked_up``) instead of sorting both, so
its memory depends on the customers alone, and not on how many orders one of them has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.schemas import (CARD_COLUMNS, INFO_COLUMNS, ORDER_COLUMNS, REPORT_VIEW_COLUMNS,
                            STATS_COLUMNS)


def _null_columns(df: DataFrame, columns) -> list:
    return [F.lit(None).cast(df.schema[c].dataType).alias(c) for c in columns]


def looked_up(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that each task keeps in memory while the other side streams past."""
    return df.hint("shuffle_hash")


def attach_stats(customers: DataFrame, stats: DataFrame, key: str = "customer_id") -> DataFrame:
    """Left join of customers to (already distinct) statistics rows; unknown keys drop out."""
    return customers.join(stats, key, "left")


def consolidate(customers_stats: DataFrame, orders: DataFrame,
                key: str = "customer_id", order_keys: DataFrame | None = None) -> DataFrame:
    """Left join of customer rows to their orders, keeping customers without orders.

    Written as an inner join plus the customers that have no order (with NULL order
    columns): the inner join lets the skewed order side be split, and the anti join only
    needs the distinct keys of the orders, which collapse before the shuffle.
    ``order_keys`` may give those keys from a cheaper source (the raw orders); by default
    they are taken from ``orders``.
    """
    order_cols = [c for c in orders.columns if c != key]
    matched = looked_up(customers_stats).join(orders, key, "inner")
    if order_keys is None:
        order_keys = orders.select(key)
    ordering_keys = order_keys.select(key).where(F.col(key).isNotNull()).distinct()
    placeholders = (customers_stats.join(looked_up(ordering_keys), key, "left_anti")
                    .select(*customers_stats.columns, *_null_columns(orders, order_cols)))
    return matched.unionByName(placeholders)


def orders_and_customers(customers: DataFrame, orders: DataFrame,
                         key: str = "customer_id") -> DataFrame:
    """Orders of known customers with the columns of ``customers``, and every customer once
    more with NULL order columns.

    Meant for counts of distinct non-NULL values, where the extra row adds nothing but lets
    customers without orders appear; ``consolidate`` would need an anti join for that.
    """
    order_cols = [c for c in orders.columns if c != key]
    alone = customers.select(*customers.columns, *_null_columns(orders, order_cols))
    return looked_up(customers).join(orders, key).unionByName(alone)


def table_orders(wide: DataFrame) -> DataFrame:
    """The published orders: one row per wide row, placeholders of order-less customers kept."""
    return wide.select(*ORDER_COLUMNS)


def table_credit_cards(customers: DataFrame) -> DataFrame:
    """The published cards: one row per customer.

    Every cleaned customer appears in the wide relation with the same card fields on each of
    its rows, so the distinct card rows of the wide relation are exactly the customers'
    card columns; projecting the customers avoids a distinct over the order-sized relation.
    """
    return customers.select(*CARD_COLUMNS)


def table_customer_info(customers: DataFrame) -> DataFrame:
    """The published customer info, one row per customer, email last (see table_credit_cards)."""
    return customers.select(*INFO_COLUMNS)


def table_customer_stats(customers_stats: DataFrame) -> DataFrame:
    """Distinct statistics per customer: the customer-level join, before orders multiply it."""
    return customers_stats.select(*STATS_COLUMNS)


def customer_dimension(info: DataFrame, stats: DataFrame, cards: DataFrame,
                       key: str = "customer_id") -> DataFrame:
    """Every key of the three customer-level tables with its info, statistics and card rows.

    A key missing from one table gets NULL columns for it. Joining orders to this relation
    once gives the same rows as joining info, statistics and cards one after the other.
    """
    keys = (info.select(key).unionByName(stats.select(key)).unionByName(cards.select(key))
            .where(F.col(key).isNotNull()).distinct())
    return (keys.join(info, key, "left").join(stats, key, "left").join(cards, key, "left"))


def report_view(orders: DataFrame, dimension: DataFrame, key: str = "customer_id",
                columns: Sequence[str] = REPORT_VIEW_COLUMNS) -> DataFrame:
    """Published orders left-joined to the combined customer-level tables
    (``customer_dimension``): one join for the order-sized side, which it preserves."""
    return orders.join(looked_up(dimension), key, "left").select(*columns)
