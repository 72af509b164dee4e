"""Column lists and types of the inputs, the intermediate relations and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve demographic fields of a customer record, in the order the records are kept.
DEMOGRAPHIC_FIELDS = [
    "address", "city", "credit_card_expires", "credit_card_number", "credit_card_provider",
    "credit_card_security_code", "customer_id", "email", "name", "phone_number", "state",
    "zip_code",
]

# Cleaned customers: the source ID is replaced by the dense customer key, which leads.
CUSTOMER_COLUMNS = ["customer_id"] + [c for c in DEMOGRAPHIC_FIELDS if c != "customer_id"]

ORDER_COLUMNS = ["order_id", "customer_id", "items", "aperitifs", "appetizers", "entrees",
                 "desserts", "total"]
COURSES = ["aperitifs", "appetizers", "entrees", "desserts"]
STATS_COLUMNS = ["customer_id", "total_orders", "total_items", "total_spent"]
STATS_MEASURES = STATS_COLUMNS[1:]

# Published tables.
CARD_COLUMNS = ["customer_id", "credit_card_expires", "credit_card_number",
                "credit_card_provider", "credit_card_security_code"]
INFO_COLUMNS = ["customer_id", "name", "phone_number", "address", "city", "state", "zip_code",
                "email"]
CONTACT_COLUMNS = ["customer_id", "name", "address", "city", "state", "phone_number", "email"]

# The consolidated relation: customers, their statistics, their orders.
WIDE_COLUMNS = CUSTOMER_COLUMNS + STATS_MEASURES + [c for c in ORDER_COLUMNS
                                                    if c != "customer_id"]

# The report's view: orders, then customer info, statistics and card columns.
REPORT_VIEW_COLUMNS = (ORDER_COLUMNS + INFO_COLUMNS[1:] + STATS_MEASURES + CARD_COLUMNS[1:])

MONEY = T.DecimalType(18, 2)

STATS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_items", T.LongType()),
    T.StructField("total_spent", MONEY),
])

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("items", T.LongType()),
    T.StructField("aperitifs", T.StringType()),
    T.StructField("appetizers", T.StringType()),
    T.StructField("entrees", T.StringType()),
    T.StructField("desserts", T.StringType()),
    T.StructField("total", MONEY),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("body", T.StringType()),
])

CUSTOMER_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CUSTOMER_COLUMNS[1:]])
