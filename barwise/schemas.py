"""Declared schemas: the quote document on the wire and the tables the jobs use.

Nothing is inferred.  The quote document keeps every leaf as a string, as
the provider sends it; numbers and times are typed later by the column
functions in ``barwise.functions.values``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, IntegerType, LongType,
    MapType, StringType, StructField, StructType, TimestampNTZType, TimestampType, VariantType,
)

# Keys of the provider's intraday quote document, exactly as it writes them.
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
SERIES_KEY = "Time Series (5min)"
INFORMATION_KEY = "Information"
ERROR_KEY = "Error Message"
LEAF_KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]

# Bar value columns, in the order of the leaf keys above.
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]

BAR_LEAVES = StructType([StructField(k, StringType()) for k in LEAF_KEYS])

# A quote document as read for flattening.  The metadata values stay
# variants so that a non-string symbol can be told apart from a string one;
# series entries keep their order and any repeated keys.
QUOTE_DOCUMENT = StructType([
    StructField(META_KEY, MapType(StringType(), VariantType())),
    StructField(SERIES_KEY, MapType(StringType(), BAR_LEAVES)),
    StructField(INFORMATION_KEY, VariantType()),
    StructField(ERROR_KEY, VariantType()),
])

# A provider response as read for screening only: the top-level keys.  The
# two quote objects are read as empty structs, so their contents are skipped
# by the parser and never materialised.
RESPONSE_ENVELOPE = StructType([
    StructField(META_KEY, StructType([])),
    StructField(SERIES_KEY, StructType([])),
    StructField(INFORMATION_KEY, VariantType()),
    StructField(ERROR_KEY, VariantType()),
])

# Topic messages as a stream source delivers them.
MESSAGES = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])

RESPONSES = StructType([
    StructField("response_id", LongType()),
    StructField("symbol", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("body", StringType()),
])

SNAPSHOT = StructType([
    StructField("symbol", StringType()),
    StructField("cached_at", TimestampType()),
    StructField("body", StringType()),
])




# Typed bars, unique on (symbol, ts).
BARS = StructType(
    [StructField("symbol", StringType()), StructField("ts", TimestampNTZType())]
    + [StructField(c, DoubleType()) for c in VALUE_COLUMNS])

# Delivery order of a bar: message timestamp, partition, offset, entry position.
ORDER_COLUMNS = ["ord_timestamp", "ord_partition", "ord_offset", "ord_pos"]

# A keyed bar table on disk: bars, the delivery order of the values held
# (null for rows seeded from an earlier store), and the date partition.
BAR_TABLE = StructType(
    BARS.fields
    + [StructField("ord_timestamp", TimestampType()),
       StructField("ord_partition", IntegerType()),
       StructField("ord_offset", LongType()),
       StructField("ord_pos", IntegerType()),
       StructField("trade_date", DateType())])

REJECTS = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("symbol", StringType()),
    StructField("ts_text", StringType()),
    StructField("reason", StringType()),
])


