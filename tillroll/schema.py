"""Fixed schemas of the tables the library reads and writes.

Schemas are never inferred: the customer id must stay text with its leading
zeros, and raw invoice dates stay text until the cleaning step parses them.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_COLUMNS = [
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
]

RAW_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoicedate", StringType()),
        StructField("price", DoubleType()),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
    ]
)

PRICE = DecimalType(12, 3)
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(38, 2)
CUSTOMER_MONEY = DecimalType(28, 2)

SALES_SCHEMA = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stockcode", StringType()),
        StructField("description", StringType()),
        StructField("quantity", IntegerType()),
        StructField("invoicedate", TimestampNTZType()),
        StructField("price", PRICE),
        StructField("customer_id", StringType()),
        StructField("country", StringType()),
        StructField("total_price", MONEY),
        StructField("revenue", MONEY),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("quarter", StringType()),
        StructField("week", IntegerType()),
        StructField("day_of_week", IntegerType()),
        StructField("day_name", StringType()),
        StructField("is_weekend", BooleanType()),
        StructField("hour", IntegerType()),
        StructField("country_clean", StringType()),
        StructField("order_id", StringType()),
    ]
)

SALES_COLUMNS = [f.name for f in SALES_SCHEMA.fields]

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("total_revenue", CUSTOMER_MONEY),
        StructField("total_orders", LongType()),
        StructField("total_items", LongType()),
        StructField("total_price", CUSTOMER_MONEY),
        StructField("first_purchase", TimestampNTZType()),
        StructField("last_purchase", TimestampNTZType()),
        StructField("country", StringType()),
        StructField("avg_order_value", DoubleType()),
        StructField("avg_items_per_order", DoubleType()),
        StructField("recency_days", IntegerType()),
        StructField("tenure_days", IntegerType()),
        StructField("r_score", IntegerType()),
        StructField("f_score", IntegerType()),
        StructField("m_score", IntegerType()),
        StructField("rfm_score", IntegerType()),
        StructField("segment", StringType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_SCHEMA.fields]
CUSTOMER_TOTALS_COLUMNS = CUSTOMER_COLUMNS[:12]

# RFM segment names, best first; the score thresholds live in operators.customers.
SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "At Risk", "Lost"]

# Cluster labels in reporting order.
CLUSTER_LABELS = [
    "High-Value Active",
    "High-Value Dormant",
    "Low-Value Active",
    "Low-Value Dormant",
]
