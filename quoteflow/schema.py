"""Schemas and fixed names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten quote fields, in the order the crawler writes them.
QUOTE_FIELDS = [
    "Rank",
    "Name",
    "Symbol",
    "Price",
    "Market Cap",
    "Volume",
    "Change (1h)",
    "Change (24h)",
    "Change (7d)",
    "uuid",
]

QUOTE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in QUOTE_FIELDS])

# Fields whose text is scrubbed in the lake: every character outside [a-zA-Z0-9 ] becomes a space.
SCRUBBED_FIELDS = ["Price", "Market Cap", "Volume"]

# Lake table: the quote plus the event date and time of day as text.
LAKE_FIELDS = QUOTE_FIELDS + ["dates", "hours"]
LAKE_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in LAKE_FIELDS])

# History table columns as written by the history job (lower-case names).
HISTORY_COLUMNS = [
    "rank",
    "name",
    "symbol",
    "price",
    "market_cap",
    "volume",
    "change_1h",
    "change_24h",
    "change_7d",
    "uuid",
    "dates",
    "hours",
    "start_date",
    "end_date",
    "is_current",
]
# Column names of a history row as produced from a message, in the same order.
HISTORY_INGEST_FIELDS = LAKE_FIELDS + ["StartDate", "EndDate", "is_current"]
HISTORY_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in HISTORY_COLUMNS])

# Columns of a record read from the quote topic (the Kafka source schema).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_ID = ["topic", "partition", "offset"]

DEFAULT_TOPIC = "current_coin_prices_topic"

# Marker the crawler writes when a selector matched nothing.
MISSING = "N/A"

# Stored ranking pages.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("crawl_id", T.StringType(), True),
        T.StructField("page_no", T.IntegerType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("html", T.StringType(), True),
    ]
)

# Offset log of a streaming run.
BATCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("end_offset", T.LongType(), True),
        T.StructField("planned_at", T.TimestampType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)

# Landing folder listing, the shape of Spark's binaryFile source with the content as text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified_at", T.TimestampType(), True),
        T.StructField("size_bytes", T.LongType(), True),
        T.StructField("content", T.StringType(), True),
    ]
)

# Typed decimal shapes.
PRICE_TYPE = T.DecimalType(38, 12)
MONEY_TYPE = T.DecimalType(38, 2)
PERCENT_TYPE = T.DecimalType(12, 4)

# Cells of a ranking row: field -> (cell class suffix, selector for the text inside the cell).
# A cell is `td.cmc-table__cell--sort-by__<suffix>`; the text is the first direct text node of the
# first element matching the inner selector (tag plus optional classes).
ROW_CLASS = "cmc-table-row"
CELL_CLASS_PREFIX = "cmc-table__cell--sort-by__"
CELL_SELECTORS = {
    "Rank": ("rank", "div"),
    "Name": ("name", "a.cmc-link"),
    "Symbol": ("symbol", "div"),
    "Price": ("price", "span"),
    "Market Cap": ("market-cap", "span.sc-11478e5d-0.chpohi"),
    "Volume": ("volume-24-h", "a.cmc-link"),
    "Change (1h)": ("percent-change-1-h", "div"),
    "Change (24h)": ("percent-change-24-h", "div"),
    "Change (7d)": ("percent-change-7-d", "div"),
}
# The next-page link: `a` inside `li.pagination__item--next`.
NEXT_LINK_CLASS = "pagination__item--next"

# Rows kept per crawl, counted across pages in page order.
ROWS_PER_CRAWL = 20
