"""Builders of small inputs for the tests."""
import datetime
import json

from pyspark.sql import functions as F

from barwise.schemas import MESSAGES, RESPONSES

LEAVES = ["1. open", "2. high", "3. low", "4. close", "5. volume"]


def quote_doc(symbol, bars, meta=True):
    """Compact JSON text of a quote document; bars is a list of (key, [5 leaf strings])."""
    parts = []
    if meta:
        parts.append('"Meta Data": {"2. Symbol": %s}' % json.dumps(symbol))
    entries = ", ".join(
        '%s: {%s}' % (json.dumps(k), ", ".join('"%s": %s' % (n, json.dumps(v))
                                                for n, v in zip(LEAVES, vals) if v is not ...))
        for k, vals in bars)
    parts.append('"Time Series (5min)": {%s}' % entries)
    return "{" + ", ".join(parts) + "}"


T0 = datetime.datetime(2025, 3, 4, 15, 0, tzinfo=datetime.timezone.utc)


def messages(spark, texts, start_offset=0, partition=0, minutes=1):
    rows = []
    for i, t in enumerate(texts):
        ts = T0 + datetime.timedelta(minutes=minutes * (start_offset + i))
        rows.append(("quotes_5min", partition, start_offset + i, ts, 0, None,
                     bytearray(t.encode("utf-8"))))
    return spark.createDataFrame(rows, MESSAGES)


def responses(spark, items):
    """items: list of (response_id, symbol, body)."""
    rows = [(rid, sym, T0 + datetime.timedelta(minutes=int(rid)), body) for rid, sym, body in items]
    return spark.createDataFrame(rows, RESPONSES)


def bars(spark, rows):
    """rows: (symbol, 'YYYY-MM-DD HH:MM:SS', close) with other values equal to close."""
    df = spark.createDataFrame(rows, "symbol string, t string, close double")
    return df.select("symbol", F.col("t").cast("timestamp_ntz").alias("ts"),
                     F.col("close").alias("open"), F.col("close").alias("high"),
                     F.col("close").alias("low"), "close", F.col("close").alias("volume"))


def collect_sorted(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols).collect()]
