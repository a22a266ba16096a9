"""Flattening of topic messages into bars, in a lenient and a strict form.

Each message value is decoded as UTF-8 and parsed once.  The series map
is exploded with its positions; all later steps are column expressions on
the exploded rows, so a message never leaves the task that read it and no
shuffle is needed to flatten.

* Lenient (``decode_bars``): every series entry becomes a row; bad numbers
  and times become nulls.
* Strict (``strict_entries``): messages without a symbol or series, bad
  times and bad numbers are refused with a reason; a repeated bar key
  inside one document keeps only its later entry.  Valid rows are
  ``decode_deliveries``; refused ones are ``reject_bad_bars``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.documents import (
    document_symbol, entry_count, is_last_occurrence, leaf, message_status, parse_document,
    renest_document, series_entries,
)
from barwise.functions.values import bar_time, bar_time_text, float32, number
from barwise.schemas import LEAF_KEYS, META_KEY, SYMBOL_KEY, VALUE_COLUMNS

DELIVERY_COLUMNS = ["symbol", "ts", *VALUE_COLUMNS, "partition", "offset", "timestamp", "pos"]


def _text(value: Column) -> Column:
    return value.cast("string")


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parsed document, string symbol and status."""
    doc = parse_document(_text(F.col("value")))
    parsed = messages.select("partition", "offset", "timestamp", doc.alias("doc"))
    with_symbol = parsed.withColumn("symbol", document_symbol(F.col("doc")))
    return with_symbol.withColumn("status", message_status(F.col("doc"), F.col("symbol")))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: whether it carries a usable quote document.

    Columns: partition, offset, timestamp, status, symbol, n_entries.
    """
    p = parsed_messages(messages)
    return p.select("partition", "offset", "timestamp", "status", "symbol",
                    entry_count(F.col("doc")).alias("n_entries"))


def _lenient_entries(messages: DataFrame) -> DataFrame:
    doc = parse_document(_text(F.col("value")))
    parsed = messages.select("partition", "offset", doc.alias("doc"))
    # The symbol is read before the explode, once for each message and not for each entry.
    sym = F.try_variant_get(F.col("doc")[META_KEY][SYMBOL_KEY], "$", "string")
    staged = parsed.select("partition", "offset", sym.alias("symbol"), series_entries(F.col("doc")).alias("entries"))
    exploded = staged.select("partition", "offset", "symbol", F.posexplode_outer("entries").alias("pos", "entry"))
    return exploded.where(F.col("pos").isNotNull())


def decode_bars(messages: DataFrame) -> DataFrame:
    """Lenient flatten: one typed row per series entry of every message.

    Repeated keys and repeated messages each give their rows; invalid times
    and numbers become nulls.  Columns: partition, offset, pos, symbol,
    ts_text, ts, open, high, low, close, volume.
    """
    e = _lenient_entries(messages)
    key = F.col("entry.key")
    leaves = F.col("entry.value")
    return e.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "symbol",
        key.alias("ts_text"), bar_time(key).alias("ts"),
        *[number(leaf(leaves, i)).alias(c) for i, c in enumerate(VALUE_COLUMNS)])


def decode_bars_float32(messages: DataFrame) -> DataFrame:
    """Lenient flatten with 32-bit values and the bar time kept as text.

    This is the row shape of stores that keep floats.  Columns: partition,
    offset, pos, symbol, timestamp, open, high, low, close, volume.
    """
    e = _lenient_entries(messages)
    leaves = F.col("entry.value")
    return e.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "symbol",
        F.col("entry.key").alias("timestamp"),
        *[float32(leaf(leaves, i)).alias(c) for i, c in enumerate(VALUE_COLUMNS)])


def kept_entries(doc: Column) -> Column:
    """The series entries a strict flatten keeps, as (pos, key, value) structs.

    ``pos`` is the entry's 0-based position in the document.  Of repeated
    keys only the later entry is kept.  Repeated keys are rare, so the
    quadratic search for them runs only for documents whose key list has
    fewer distinct values than entries; every other document keeps all its
    entries after one hashed pass.
    """
    entries = series_entries(doc)
    keys = F.map_keys(doc["Time Series (5min)"])
    indexed = F.transform(entries, lambda e, i: F.struct(
        i.alias("pos"), e["key"].alias("key"), e["value"].alias("value")))
    unique = F.size(F.array_distinct(keys)) == F.size(keys)
    later_only = F.filter(indexed, lambda e: is_last_occurrence(keys, e["key"], e["pos"]))
    return F.when(unique, indexed).otherwise(later_only)


def valid_bars(doc: Column) -> Column:
    """The bars that a strict flatten keeps of a document, as an array of (ts, values) structs."""
    bars = F.transform(kept_entries(doc), lambda e: F.struct(
        bar_time(e["key"]).alias("ts"), *[number(leaf(e["value"], i)).alias(c) for i, c in enumerate(VALUE_COLUMNS)]))
    return F.filter(bars, lambda b: reduce(and_, [b[c].isNotNull() for c in ("ts", *VALUE_COLUMNS)]))


def strict_entries(messages: DataFrame) -> DataFrame:
    """Every message and kept entry classified by the strict flatten.

    A message that is not ok gives one row with its status as ``reason``.
    In an ok message each kept entry (the later of repeated keys) gives a
    row with reason ``bad_timestamp``, ``bad_number`` or null when valid;
    an empty series gives no row.  Columns: partition, offset, timestamp,
    symbol, pos, ts_text, ts, open, high, low, close, volume, reason.
    """
    p = parsed_messages(messages)
    ok = F.col("status") == F.lit("ok")
    staged = p.select("partition", "offset", "timestamp", "symbol", "status",
                      F.when(ok, kept_entries(F.col("doc"))).alias("entries"))
    exploded = staged.select(
        "partition", "offset", "timestamp", "symbol", "status",
        F.explode_outer("entries").alias("entry"))
    kept = exploded.where(~ok | F.col("entry").isNotNull())
    leaves = F.col("entry.value")
    key = F.col("entry.key")
    values = [number(leaf(leaves, i)).alias(c) for i, c in enumerate(VALUE_COLUMNS)]
    typed = kept.select(
        "partition", "offset", "timestamp", "symbol", "status",
        F.col("entry.pos").cast("int").alias("pos"), key.alias("ts_text"),
        bar_time(key).alias("ts"), *values)
    any_bad = None
    for c in VALUE_COLUMNS:
        cond = F.col(c).isNull()
        any_bad = cond if any_bad is None else (any_bad | cond)
    reason = (F.when(~ok, F.col("status"))
              .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
              .when(any_bad, F.lit("bad_number")))
    return typed.withColumn("reason", reason).drop("status")


def deliveries_of(strict: DataFrame) -> DataFrame:
    """Valid rows of a strict classification, in delivery columns."""
    return strict.where(F.col("reason").isNull()).select(*DELIVERY_COLUMNS)


def rejects_of(strict: DataFrame) -> DataFrame:
    """Refused rows of a strict classification, in reject columns."""
    return strict.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "symbol",
        F.when(F.col("pos").isNotNull(), F.col("ts_text")).alias("ts_text"), "reason")


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Strict flatten: the valid bars of every ok message, ready for keyed writes.

    Columns: symbol, ts, open, high, low, close, volume, partition, offset,
    timestamp (the message's), pos.
    """
    return deliveries_of(strict_entries(messages))


def reject_bad_bars(messages: DataFrame) -> DataFrame:
    """Quarantine rows: every refused message or bar with its reason.

    Columns: partition, offset, symbol, ts_text, reason.
    """
    return rejects_of(strict_entries(messages))


class StrictDecodeError(ValueError):
    """Raised by the fail mode of the strict flatten."""


def strict_decode_or_fail(messages: DataFrame) -> DataFrame:
    """Fail mode of the strict flatten.

    The classified rows are checked first: when any row would be refused
    the job stops with an error naming the reason, before any row is
    written.  Otherwise the valid deliveries are returned.
    """
    strict = strict_entries(messages)
    first = (strict.where(F.col("reason").isNotNull())
             .select("reason", "partition", "offset", "ts_text").limit(1).collect())
    if first:
        r = first[0]
        raise StrictDecodeError(
            f"strict decode refused input: reason={r['reason']} partition={r['partition']} "
            f"offset={r['offset']} ts_text={r['ts_text']}")
    return deliveries_of(strict)


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Quarantine counts per reason: rows and distinct messages.

    Two aggregation levels, each combined map-side, so a reason held by
    most rows never gathers its rows in one task.
    """
    per_message = rejects.groupBy("reason", "partition", "offset").agg(F.count("*").alias("n"))
    return per_message.groupBy("reason").agg(
        F.sum("n").cast("bigint").alias("n_rejects"), F.count("*").cast("bigint").alias("n_messages"))


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Republished documents per symbol: messages, distinct values, repeats.

    Values are compared by their exact bytes through a SHA-256 digest, with
    the length as a second key; the first level groups by symbol and
    digest with a map-side combine, so a symbol with most of the topic does
    not land in one task with all its values.
    """
    doc = parse_document(_text(F.col("value")))
    staged = messages.select(doc.alias("doc"), F.sha2(F.col("value"), 256).alias("digest"),
                             F.octet_length("value").alias("len"))
    keyed = staged.select(document_symbol(F.col("doc")).alias("symbol"), "digest", "len")
    per_value = keyed.groupBy("symbol", "digest", "len").agg(F.count("*").alias("n"))
    out = per_value.groupBy("symbol").agg(
        F.sum("n").cast("bigint").alias("n_messages"), F.count("*").cast("bigint").alias("n_distinct"))
    return out.withColumn("n_repeated", F.col("n_messages") - F.col("n_distinct"))


def renest_bars(deliveries: DataFrame) -> DataFrame:
    """Each delivered bar as a one-bar quote document with numeric leaves.

    Columns: partition, offset, ts, doc.
    """
    doc = renest_document(F.col("symbol"), bar_time_text(F.col("ts")),
                          [F.col(c) for c in VALUE_COLUMNS])
    return deliveries.select("partition", "offset", "ts", doc.alias("doc"))


def encode_documents(bars: DataFrame) -> DataFrame:
    """Encode bars as quote documents, one per symbol and trading date.

    Leaves are strings written so that they read back as the same double;
    a null value is written as JSON null.  A symbol-date holds at most one
    bar per five-minute slot, so every document is small.  Columns:
    symbol, trade_date, value (UTF-8 JSON bytes).
    """
    leaves = F.struct(*[F.col(c).cast("string").alias(k) for c, k in zip(VALUE_COLUMNS, LEAF_KEYS)])
    entry = F.struct(bar_time_text(F.col("ts")).alias("k"), leaves.alias("v"))
    grouped = bars.groupBy("symbol", F.to_date("ts").alias("trade_date")).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"))
    doc = F.struct(
        F.create_map(F.lit(SYMBOL_KEY), F.col("symbol")).alias(META_KEY),
        F.map_from_entries("entries").alias("Time Series (5min)"))
    return grouped.select("symbol", "trade_date",
                          F.encode(F.to_json(doc, {"ignoreNullFields": "false"}), "UTF-8").alias("value"))


def encode_bars_roundtrip(bars: DataFrame) -> DataFrame:
    """Encode bars as documents and decode them again with the lenient rules.

    Returns one row per bar whose five values are all non-null; a correct
    round trip returns exactly those input bars.
    """
    docs = encode_documents(bars).select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "value")
    decoded = decode_bars(docs)
    full = None
    for c in VALUE_COLUMNS:
        cond = F.col(c).isNotNull()
        full = cond if full is None else (full & cond)
    return decoded.where(full & F.col("ts").isNotNull()).select("symbol", "ts", *VALUE_COLUMNS)


# DuckDB statements of the same results, used by the tests as an
# independent statement of each result (tables registered as views).
SQL_NUMBER_REGEX = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
SQL_BAR_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
SQL_LEAVES = [("o1", "1. open"), ("o2", "2. high"), ("o3", "3. low"), ("o4", "4. close"),
              ("o5", "5. volume")]

MESSAGE_TEXT_SQL = 'SELECT "partition", "offset", "timestamp", decode(value) AS t FROM quote_messages'


def _sql_time(k: str) -> str:
    return f"CASE WHEN regexp_full_match({k}, '{SQL_BAR_TIME_REGEX}') THEN TRY_CAST({k} AS TIMESTAMP) END"


def _sql_number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{SQL_NUMBER_REGEX}') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END")


def _sql_float32(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{SQL_NUMBER_REGEX}') THEN TRY_CAST({x} AS FLOAT) "
            f"WHEN {x} = 'NaN' THEN CAST('NaN' AS FLOAT) END")


def _sql_leaves(v: str) -> str:
    return ", ".join(f"json_extract_string({v}, '$.\"{key}\"') AS {alias}" for alias, key in SQL_LEAVES)


def parsed_messages_sql(src: str = MESSAGE_TEXT_SQL, ids: str = '"partition", "offset", "timestamp"') -> str:
    """Status, symbol, entry count and text of every document of ``src`` (ids..., t)."""
    return f"""
WITH m AS ({src}),
v AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj FROM m),
o AS (SELECT {ids}, t, json_type(t, '$."Meta Data"') AS mt,
             json_type(t, '$."Meta Data"."2. Symbol"') AS st,
             json_extract_string(t, '$."Meta Data"."2. Symbol"') AS sv,
             json_type(t, '$."Time Series (5min)"') AS tt
      FROM v WHERE is_obj)
SELECT {ids},
       CASE WHEN mt IS DISTINCT FROM 'OBJECT' OR st IS DISTINCT FROM 'VARCHAR' OR sv = ''
            THEN 'missing_symbol'
            WHEN tt IS DISTINCT FROM 'OBJECT' THEN 'missing_series' ELSE 'ok' END AS status,
       CASE WHEN st = 'VARCHAR' THEN sv END AS symbol,
       CASE WHEN tt = 'OBJECT' THEN len(json_keys(t, '$."Time Series (5min)"')) ELSE 0 END
           AS n_entries,
       t
FROM o
UNION ALL
SELECT {ids}, 'malformed_json', NULL, 0, t FROM v WHERE NOT is_obj"""


PARSE_MESSAGES_SQL = f"""
SELECT "partition", "offset", "timestamp", status, symbol, n_entries
FROM ({parsed_messages_sql()})"""


def _lenient_sql(leaf_fn) -> str:
    return f"""
WITH m AS ({MESSAGE_TEXT_SQL}),
v AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS is_obj FROM m),
s AS (SELECT "partition", "offset", json_extract_string(t, '$."Meta Data"."2. Symbol"') AS symbol,
             json_extract(t, '$."Time Series (5min)"') AS ser
      FROM v WHERE is_obj AND json_type(t, '$."Time Series (5min)"') = 'OBJECT'),
e AS (SELECT "partition", "offset", symbol, unnest(range(len(json_keys(ser)))) AS pos,
             unnest(json_keys(ser)) AS k, unnest(json_extract(ser, '$.*')) AS v FROM s),
l AS (SELECT *, {_sql_leaves("v")} FROM e)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, symbol, {leaf_fn}
FROM l"""


DECODE_BARS_SQL = _lenient_sql(
    f"k AS ts_text, {_sql_time('k')} AS ts, "
    + ", ".join(f"{_sql_number(a)} AS {c}" for (a, _), c in zip(SQL_LEAVES, VALUE_COLUMNS)))

DECODE_BARS_FLOAT32_SQL = _lenient_sql(
    "k AS \"timestamp\", "
    + ", ".join(f"{_sql_float32(a)} AS {c}" for (a, _), c in zip(SQL_LEAVES, VALUE_COLUMNS)))


def strict_sql(src: str = MESSAGE_TEXT_SQL, ids: str = '"partition", "offset", "timestamp"',
               part: str = '"partition", "offset"') -> str:
    """Typed kept entries of the ok documents of ``src``: ids, symbol, pos, k, ts, values."""
    return f"""
WITH pm AS ({parsed_messages_sql(src, ids)}),
s AS (SELECT {ids}, symbol, json_extract(t, '$."Time Series (5min)"') AS ser FROM pm
      WHERE status = 'ok'),
e AS (SELECT {ids}, symbol, unnest(range(len(json_keys(ser)))) AS pos,
             unnest(json_keys(ser)) AS k, unnest(json_extract(ser, '$.*')) AS v FROM s),
kept AS (SELECT * FROM e QUALIFY pos = max(pos) OVER (PARTITION BY {part}, k)),
l AS (SELECT *, {_sql_leaves("v")} FROM kept)
SELECT {ids}, symbol, CAST(pos AS INTEGER) AS pos, k, {_sql_time('k')} AS ts,
       {", ".join(f"{_sql_number(a)} AS {c}" for (a, _), c in zip(SQL_LEAVES, VALUE_COLUMNS))}
FROM l"""


_ALL_VALUES = " AND ".join(f"{c} IS NOT NULL" for c in VALUE_COLUMNS)
_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in VALUE_COLUMNS)

DECODE_DELIVERIES_SQL = f"""
SELECT symbol, ts, open, high, low, close, volume, "partition", "offset", "timestamp", pos
FROM ({strict_sql()}) WHERE ts IS NOT NULL AND {_ALL_VALUES}"""

REJECT_BAD_BARS_SQL = f"""
SELECT "partition", "offset", symbol, NULL AS ts_text, status AS reason
FROM ({parsed_messages_sql()}) WHERE status <> 'ok'
UNION ALL
SELECT "partition", "offset", symbol, k AS ts_text,
       CASE WHEN ts IS NULL THEN 'bad_timestamp' ELSE 'bad_number' END AS reason
FROM ({strict_sql()}) WHERE ts IS NULL OR {_ANY_NULL}"""

REJECT_SUMMARY_SQL = f"""
SELECT reason, count(*) AS n_rejects, count(DISTINCT ("partition", "offset")) AS n_messages
FROM ({REJECT_BAD_BARS_SQL}) GROUP BY reason"""

DUPLICATE_MESSAGES_SQL = f"""
WITH p AS ({PARSE_MESSAGES_SQL})
SELECT p.symbol, count(*) AS n_messages, count(DISTINCT m.value) AS n_distinct,
       count(*) - count(DISTINCT m.value) AS n_repeated
FROM quote_messages m JOIN p USING ("partition", "offset") GROUP BY p.symbol"""

PRINT_RAW_MESSAGES_SQL = """
SELECT "partition", "offset", "timestamp", decode(value) AS text FROM quote_messages"""


def encode_bars_roundtrip_sql(bars: str) -> str:
    return f"SELECT symbol, ts, open, high, low, close, volume FROM ({bars}) WHERE {_ALL_VALUES}"
