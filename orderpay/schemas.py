"""Fixed schemas of the order, payment and report tables.

Schemas are always given to readers and never inferred from files: inference
costs an extra pass over the input and can change a column's type from one
delivery to the next.  Every field is nullable.
"""

from pyspark.sql import types as T

ORDER_COLUMNS = [
    "order_id",
    "product",
    "unit_price",
    "quantity",
    "created_at",
    "state",
    "customer_id",
]

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("unit_price", T.FloatType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("customer_id", T.LongType(), True),
    ]
)

FRAUD_CHECK_TYPE = T.StructType(
    [
        T.StructField("is_fraud", T.BooleanType(), True),
        T.StructField("score", T.FloatType(), True),
    ]
)

PAYMENT_COLUMNS = [
    "order_id",
    "payment_method",
    "amount",
    "approved",
    "processed_at",
    "fraud_check",
]

PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("amount", T.FloatType(), True),
        T.StructField("approved", T.BooleanType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
        T.StructField("fraud_check", FRAUD_CHECK_TYPE, True),
    ]
)

# Payments with the fraud check flattened into two top-level columns.
FLAT_PAYMENT_COLUMNS = [
    "order_id",
    "payment_method",
    "amount",
    "approved",
    "processed_at",
    "is_fraud",
    "fraud_score",
]

REPORT_COLUMNS = ["order_id", "state", "payment_method", "total_amount", "created_at"]

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType(), True),
        T.StructField("state", T.StringType(), True),
        T.StructField("payment_method", T.StringType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("created_at", T.TimestampType(), True),
    ]
)

# A delivered text file as a table: one row per line, numbered from 1.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_number", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
