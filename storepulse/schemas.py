"""Table shapes and the defaults shared by every job."""

from pyspark.sql import types as T

# The nine columns of a shopper event, in export order.
EVENT_COLUMNS = (
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
)

# Columns that hold 64-bit integers; price is the only floating column.
INTEGER_COLUMNS = ("product_id", "category_id", "user_id")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

TEXT_EVENT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_COLUMNS])

# Record layout of a message topic, as the Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The columns that identify one record of a topic.
RECORD_KEY = ("topic", "partition", "offset")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("view_count", T.LongType()),
        T.StructField("cart_count", T.LongType()),
        T.StructField("purchase_count", T.LongType()),
    ]
)

# Event types the brand report counts, and the report column each one fills.
REPORT_EVENT_TYPES = ("view", "cart", "purchase")
REPORT_METRICS = tuple(f"{t}_count" for t in REPORT_EVENT_TYPES)

# Event types the dashboard's live series plots, in plotting order.
SERIES_EVENT_TYPES = ("view", "purchase", "cart")

# Brands the dashboard shows when no watchlist table is given, in display order.
DEFAULT_WATCHLIST = (
    "samsung",
    "apple",
    "asus",
    "msi",
    "gigabyte",
    "dell",
    "hp",
    "lenovo",
    "sony",
    "intel",
)

BATCH_SECONDS = 2  # width of one streaming batch interval
AGGREGATE_KEY = "event_type_agg"  # message key of a per-batch count message
SERIES_LENGTH = 15  # points kept by the dashboard's live series
TOP_BRANDS = 20  # rows shown per sorted brand count
PREVIEW_ROWS = 10  # rows printed per streaming result and batch

EVENT_TOPIC = "shop-events"
ANALYTICS_TOPIC = "shop-analytics"

# Wide-column store: the count history and the brand report.
HISTORY_TABLE = "activity"
HISTORY_FAMILY = "events"
REPORT_TABLE = "brand-metrics"
REPORT_FAMILY = "report"
