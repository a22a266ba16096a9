"""Keyed merges of delivered bars and audits of the delivery history.

A bar key is (symbol, ts); symbols compare exactly.  The delivery order of
a bar is (message timestamp, partition, offset, entry position).  Rows of
an earlier store carry no order and count as older than any delivery.

Both conflict rules are one grouped aggregation (``max_by`` / ``min_by``
over an order struct) with a map-side combine, so a key or symbol that is
delivered very often never gathers all its deliveries in one task, and no
join between store and deliveries is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.values import utc_hour
from barwise.session import materialize
from barwise.schemas import ORDER_COLUMNS, VALUE_COLUMNS

KEY = ["symbol", "ts"]


def delivery_order_columns(deliveries: DataFrame) -> DataFrame:
    """Deliveries in bar-table shape: bars plus their order columns."""
    return deliveries.select(
        *KEY, *VALUE_COLUMNS,
        F.col("timestamp").alias("ord_timestamp"), F.col("partition").alias("ord_partition"),
        F.col("offset").alias("ord_offset"), F.col("pos").alias("ord_pos"))


def seeded(bars: DataFrame) -> DataFrame:
    """Store rows in bar-table shape, with no delivery order."""
    return bars.select(
        *KEY, *VALUE_COLUMNS,
        F.lit(None).cast("timestamp").alias("ord_timestamp"),
        F.lit(None).cast("int").alias("ord_partition"),
        F.lit(None).cast("bigint").alias("ord_offset"),
        F.lit(None).cast("int").alias("ord_pos"))


def order_key() -> Column:
    """Comparable order of a row: any delivery sorts after every unordered store row."""
    return F.struct(
        F.col("ord_timestamp").isNotNull().cast("int").alias("delivered"),
        *[F.col(c) for c in ORDER_COLUMNS])


def resolve(rows: DataFrame, policy: str, columns: list[str] = VALUE_COLUMNS + ORDER_COLUMNS) -> DataFrame:
    """One row per key from bar-table rows: the latest (``last``) or the
    earliest (``first``) by order.  Unordered store rows lose to any delivery
    under ``last`` and win under ``first``.  Only the ``columns`` that are
    returned beside the key are shuffled with the order of a row."""
    payload = F.struct(*columns)
    pick = F.max_by if policy == "last" else F.min_by
    if policy not in ("last", "first"):
        raise ValueError(f"unknown conflict policy: {policy}")
    out = rows.groupBy(*KEY).agg(pick(payload, order_key()).alias("_v"))
    return out.select(*KEY, *[F.col(f"_v.{c}").alias(c) for c in columns])


def current_bars(deliveries: DataFrame) -> DataFrame:
    """The bar table built from the topic alone: each key's last delivered values."""
    return resolve(delivery_order_columns(deliveries), "last", VALUE_COLUMNS)


def first_bars(deliveries: DataFrame) -> DataFrame:
    """Each key's first delivered values; later revisions are ignored."""
    return resolve(delivery_order_columns(deliveries), "first", VALUE_COLUMNS)


def upsert_latest(store: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Last write wins: store bars overwritten by the latest delivery of each key."""
    rows = seeded(store).unionByName(delivery_order_columns(deliveries))
    return resolve(rows, "last", VALUE_COLUMNS)


def insert_if_absent(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """First write wins: ledger bars unchanged, absent keys take their first delivery."""
    rows = seeded(ledger).unionByName(delivery_order_columns(deliveries))
    return resolve(rows, "first", VALUE_COLUMNS)


def store_report(latest: DataFrame, first: DataFrame) -> DataFrame:
    """Per key of either store: the close each holds and whether it holds the key."""
    a = latest.select(*KEY, F.col("close").alias("latest_close"), F.lit(True).alias("in_latest"))
    b = first.select(*KEY, F.col("close").alias("first_close"), F.lit(True).alias("in_first"))
    j = a.join(b, KEY, "full_outer")
    return j.select(*KEY, "latest_close", "first_close",
                    F.coalesce("in_latest", F.lit(False)).alias("in_latest"),
                    F.coalesce("in_first", F.lit(False)).alias("in_first"))


def store_divergence(store: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keys on which the two stores disagree: missing from one, or different values.

    Ledger values are rounded to the nearest 32-bit float before comparing,
    as the last-write store keeps floats; two nulls are equal.
    Columns: symbol, ts, status, store_close, ledger_close.
    """
    s = store.select(*KEY, F.lit(True).alias("_in_s"),
                     *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS])
    g = ledger.select(*KEY, F.lit(True).alias("_in_l"),
                      *[F.col(c).alias(f"l_{c}") for c in VALUE_COLUMNS])
    j = s.join(g, KEY, "full_outer")
    same = None
    for c in VALUE_COLUMNS:
        rounded = F.col(f"l_{c}").cast("float").cast("double")
        eq = F.col(f"s_{c}").eqNullSafe(rounded)
        same = eq if same is None else (same & eq)
    status = (F.when(F.col("_in_l").isNull(), F.lit("store_only"))
              .when(F.col("_in_s").isNull(), F.lit("ledger_only"))
              .when(~same, F.lit("differ")))
    return (j.withColumn("status", status).where(F.col("status").isNotNull())
            .select(*KEY, "status", F.col("s_close").alias("store_close"),
                    F.col("l_close").alias("ledger_close")))


def _delivery_order() -> Column:
    return F.struct("timestamp", "partition", "offset", "pos")


def revision_audit(deliveries: DataFrame) -> DataFrame:
    """Bars delivered with more than one distinct set of values over time.

    First level: one row per (key, version) with its count and first and
    last delivery order; second level: per key.  Columns: symbol, ts,
    n_deliveries, n_versions, first_close, last_close.
    """
    o = _delivery_order()
    versions = deliveries.groupBy(*KEY, *VALUE_COLUMNS).agg(
        F.count("*").alias("_n"), F.min(o).alias("_first"), F.max(o).alias("_last"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_n").cast("bigint").alias("n_deliveries"),
        F.count("*").cast("bigint").alias("n_versions"),
        F.min_by("close", "_first").alias("first_close"),
        F.max_by("close", "_last").alias("last_close"))
    return per_key.where(F.col("n_versions") > 1)


def newest_of_messages(deliveries: DataFrame) -> DataFrame:
    """One row per message with bars: its position, symbol, timestamp and newest bar time."""
    return deliveries.groupBy("partition", "offset", "symbol", "timestamp").agg(F.max("ts").alias("newest_ts"))


def late_bars(deliveries: DataFrame) -> DataFrame:
    """Messages whose newest bar is older than one an earlier message of the
    same symbol already delivered.

    The per-message maxima (one row per message) are materialised once, as
    both levels of ``late_messages`` read them.  Columns: partition, offset,
    symbol, newest_ts, prior_newest_ts.
    """
    return late_messages(materialize(newest_of_messages(deliveries)))


def late_messages(messages: DataFrame) -> DataFrame:
    """``late_bars`` from the newest bar time of every message.

    The running maximum over a symbol's messages is computed in two levels:
    inside each UTC hour of the message timestamp, and across hours from
    per-hour maxima, so a symbol with most of the topic is still split by
    hour.
    """
    msgs = messages.withColumn("_chunk", utc_hour(F.col("timestamp")))
    per_chunk = msgs.groupBy("symbol", "_chunk").agg(F.max("newest_ts").alias("_chunk_max"))
    wc = Window.partitionBy("symbol").orderBy("_chunk")
    carried = per_chunk.select(
        "symbol", "_chunk",
        F.max("_chunk_max").over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    wm = Window.partitionBy("symbol", "_chunk").orderBy("timestamp", "partition", "offset")
    inner = msgs.withColumn(
        "_inner", F.max("newest_ts").over(wm.rowsBetween(Window.unboundedPreceding, -1)))
    j = inner.join(carried, ["symbol", "_chunk"])
    prior = F.greatest("_inner", "_carry")
    return (j.withColumn("prior_newest_ts", prior)
            .where(F.col("prior_newest_ts") > F.col("newest_ts"))
            .select("partition", "offset", "symbol", "newest_ts", "prior_newest_ts"))


# DuckDB statements of the same results, used by the tests as an
# independent statement of each result.  ``deliveries`` is a statement with
# the decode_deliveries columns; ``store`` and ``ledger`` are bar statements.
_SQL_VALUES = "open, high, low, close, volume"
_SQL_DESC = '"timestamp" DESC, "partition" DESC, "offset" DESC, pos DESC'
_SQL_ASC = '"timestamp", "partition", "offset", pos'


def current_bars_sql(deliveries: str) -> str:
    return f"""
SELECT symbol, ts, {_SQL_VALUES} FROM ({deliveries})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY {_SQL_DESC}) = 1"""


def first_bars_sql(deliveries: str) -> str:
    return f"""
SELECT symbol, ts, {_SQL_VALUES} FROM ({deliveries})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY {_SQL_ASC}) = 1"""


def _union_sql(store: str, deliveries: str) -> str:
    return f"""
SELECT symbol, ts, {_SQL_VALUES}, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS "timestamp",
       CAST(NULL AS INTEGER) AS "partition", CAST(NULL AS BIGINT) AS "offset",
       CAST(NULL AS INTEGER) AS pos FROM ({store})
UNION ALL
SELECT symbol, ts, {_SQL_VALUES}, 1, "timestamp", "partition", "offset", pos FROM ({deliveries})"""


def upsert_latest_sql(store: str, deliveries: str) -> str:
    return f"""
SELECT symbol, ts, {_SQL_VALUES} FROM ({_union_sql(store, deliveries)})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY src DESC, {_SQL_DESC}) = 1"""


def insert_if_absent_sql(ledger: str, deliveries: str) -> str:
    return f"""
SELECT symbol, ts, {_SQL_VALUES} FROM ({_union_sql(ledger, deliveries)})
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY src, {_SQL_ASC}) = 1"""


def load_to_stores_sql(store: str, ledger: str, deliveries: str) -> str:
    return f"""
SELECT 'latest' AS store, * FROM ({upsert_latest_sql(store, deliveries)})
UNION ALL
SELECT 'first' AS store, * FROM ({insert_if_absent_sql(ledger, deliveries)})"""


def dual_store_write_sql(store: str, ledger: str, deliveries: str) -> str:
    return f"""
WITH a AS ({upsert_latest_sql(store, deliveries)}), b AS ({insert_if_absent_sql(ledger, deliveries)})
SELECT coalesce(a.symbol, b.symbol) AS symbol, coalesce(a.ts, b.ts) AS ts,
       a.close AS latest_close, b.close AS first_close,
       a.symbol IS NOT NULL AS in_latest, b.symbol IS NOT NULL AS in_first
FROM a FULL OUTER JOIN b ON a.symbol = b.symbol AND a.ts = b.ts"""


def store_divergence_sql(store: str, ledger: str) -> str:
    same = " AND ".join(
        f"s.{c} IS NOT DISTINCT FROM CAST(CAST(l.{c} AS FLOAT) AS DOUBLE)"
        for c in VALUE_COLUMNS)
    return f"""
WITH s AS ({store}), l AS ({ledger})
SELECT coalesce(s.symbol, l.symbol) AS symbol, coalesce(s.ts, l.ts) AS ts,
       CASE WHEN l.symbol IS NULL THEN 'store_only' WHEN s.symbol IS NULL THEN 'ledger_only'
            ELSE 'differ' END AS status,
       s.close AS store_close, l.close AS ledger_close
FROM s FULL OUTER JOIN l ON s.symbol = l.symbol AND s.ts = l.ts
WHERE l.symbol IS NULL OR s.symbol IS NULL OR NOT ({same})"""


def revision_audit_sql(deliveries: str) -> str:
    return f"""
WITH o AS (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY {_SQL_ASC}) AS rf,
                  row_number() OVER (PARTITION BY symbol, ts ORDER BY {_SQL_DESC}) AS rl
           FROM ({deliveries}))
SELECT symbol, ts, count(*) AS n_deliveries,
       count(DISTINCT ({_SQL_VALUES})) AS n_versions,
       max(CASE WHEN rf = 1 THEN close END) AS first_close,
       max(CASE WHEN rl = 1 THEN close END) AS last_close
FROM o GROUP BY symbol, ts HAVING count(DISTINCT ({_SQL_VALUES})) > 1"""


def late_bars_sql(deliveries: str) -> str:
    return f"""
WITH msgs AS (SELECT "partition", "offset", symbol, "timestamp", max(ts) AS newest_ts
              FROM ({deliveries}) GROUP BY ALL),
p AS (SELECT *, max(newest_ts) OVER (PARTITION BY symbol ORDER BY "timestamp", "partition", "offset"
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_newest_ts FROM msgs)
SELECT "partition", "offset", symbol, newest_ts, prior_newest_ts FROM p
WHERE prior_newest_ts > newest_ts"""


def _inputs_sql():
    from barwise.operators.decode import DECODE_DELIVERIES_SQL
    from barwise.sources.tables import READ_PRICE_LEDGER_SQL, READ_PRICE_STORE_SQL
    return READ_PRICE_STORE_SQL, READ_PRICE_LEDGER_SQL, DECODE_DELIVERIES_SQL


_S, _L, _D = _inputs_sql()
CURRENT_BARS_SQL = current_bars_sql(_D)
FIRST_BARS_SQL = first_bars_sql(_D)
REVISION_AUDIT_SQL = revision_audit_sql(_D)
LATE_BARS_SQL = late_bars_sql(_D)
UPSERT_LATEST_SQL = upsert_latest_sql(_S, _D)
INSERT_IF_ABSENT_SQL = insert_if_absent_sql(_L, _D)
LOAD_QUOTES_TO_STORES_SQL = load_to_stores_sql(_S, _L, _D)
DUAL_STORE_WRITE_SQL = dual_store_write_sql(_S, _L, _D)
STORE_DIVERGENCE_SQL = store_divergence_sql(_S, _L)
