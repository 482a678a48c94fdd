"""Declared schemas of the landed tables. Every column is nullable; the readers
apply these schemas instead of trusting whatever the files claim."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# One row per order line as delivered by the order system.
ORDERS_SOURCE = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DecimalType(5, 2)),
    StructField("order_seq", LongType()),
    StructField("landed_at", TimestampType()),
])

# One full row image per insert, update or delete of a customer.
CUSTOMERS_CDF = StructType([
    StructField("customer_id", StringType()),
    StructField("tier", StringType()),
    StructField("city", StringType()),
    StructField("operation", StringType()),
    StructField("sequence_num", LongType()),
    StructField("landed_at", TimestampType()),
])

# The expectations declared on a dataset: a SQL predicate and a policy per rule.
QUALITY_RULES = StructType([
    StructField("rule_name", StringType()),
    StructField("dataset", StringType()),
    StructField("predicate", StringType()),
    StructField("policy", StringType()),
])
