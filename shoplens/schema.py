"""Declared schemas of the shop's tables."""

from pyspark.sql import types as T

# The nine columns of the event log, in the order of the delivery CSV header.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("product_id", T.LongType(), True),
        T.StructField("category_id", T.LongType(), True),
        T.StructField("category_code", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("price", T.DecimalType(18, 2), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("user_session", T.StringType(), True),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Header line of every delivery CSV file.
CSV_HEADER = ",".join(EVENT_COLUMNS)

# Funnel steps, as logged in event_type.
VIEW = "view"
CART = "cart"
REMOVE_FROM_CART = "remove_from_cart"
PURCHASE = "purchase"
KNOWN_EVENT_TYPES = (VIEW, CART, REMOVE_FROM_CART, PURCHASE)

# Numeric columns summarised by the profiling operators, ids included.
NUMERIC_EVENT_COLUMNS = ["product_id", "category_id", "price", "user_id"]
