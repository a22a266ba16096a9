"""Checks that warn of bad or outdated prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.documents import ACCEPTED_STATUSES
from barwise.functions.values import epoch_seconds
from barwise.operators.ingest import SCREEN_RESPONSES_SQL, requested_symbols
from barwise.operators.merge import UPSERT_LATEST_SQL
from barwise.schemas import VALUE_COLUMNS
from barwise.session import materialize


def bar_faults(bars: DataFrame) -> DataFrame:
    """Every bar with the first reason why it can't be real, or null for a sound bar.

    ``missing_value``: a value is null; ``bad_price``: a price is 0 or less; ``bad_volume``: the
    volume is below 0; ``bad_range``: low or high doesn't enclose the other prices.
    """
    missing = F.greatest(*[F.col(c).isNull() for c in VALUE_COLUMNS])
    reason = (F.when(missing, "missing_value")
              .when(F.least("open", "high", "low", "close") <= 0, "bad_price")
              .when(F.col("volume") < 0, "bad_volume")
              .when((F.col("low") > F.least("open", "high", "close")) | (F.col("high") < F.greatest("open", "close")),
                    "bad_range"))
    return bars.withColumn("reason", reason)


def quote_freshness(watchlist: DataFrame, cache: DataFrame, screen: DataFrame, bars: DataFrame) -> DataFrame:
    """How far each requested symbol's newest bar lags behind the newest bar of all symbols.

    ``screen`` holds one screened response per row.  The age of the cache entry, the last accepted
    response and the number of refused ones after it tell why a symbol is behind.  Columns: symbol,
    newest_ts, behind_seconds, cached_at, last_accepted_at, n_refused.
    """
    newest = materialize(bars.groupBy("symbol").agg(F.max("ts").alias("newest_ts")))
    market = newest.agg(F.max("newest_ts")).scalar()
    screen = materialize(screen.select("symbol", "response_id", "fetched_at",
                                       F.col("status").isin(ACCEPTED_STATUSES).alias("accepted")))
    accepted = screen.where("accepted").groupBy("symbol").agg(
        F.max("response_id").alias("last_id"), F.max_by("fetched_at", "response_id").alias("last_accepted_at"))
    refused = (screen.where("NOT accepted").join(accepted, "symbol", "left")
               .where("last_id IS NULL OR response_id > last_id")
               .groupBy("symbol").agg(F.count("*").alias("n_refused")))
    return (requested_symbols(watchlist)
            .join(newest, "symbol", "left").join(cache.select("symbol", "cached_at"), "symbol", "left")
            .join(accepted, "symbol", "left").join(refused, "symbol", "left")
            .select("symbol", "newest_ts",
                    (epoch_seconds(market) - epoch_seconds(F.col("newest_ts"))).cast("long").alias("behind_seconds"),
                    "cached_at", "last_accepted_at", F.coalesce("n_refused", F.lit(0)).alias("n_refused")))


# DuckDB statements of the same results, used by the tests.
SUSPECT_BARS_SQL = f"""
SELECT *, CASE
  WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
  WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
  WHEN volume < 0 THEN 'bad_volume'
  WHEN low > open OR low > high OR low > close OR high < open OR high < close THEN 'bad_range' END AS reason
FROM ({UPSERT_LATEST_SQL}) WHERE reason IS NOT NULL"""

QUOTE_FRESHNESS_SQL = f"""
WITH newest AS (SELECT symbol, max(ts) AS newest_ts FROM ({UPSERT_LATEST_SQL}) GROUP BY symbol),
s AS (SELECT *, status IN ('ok', 'unrecognized') AS accepted FROM ({SCREEN_RESPONSES_SQL})),
a AS (SELECT symbol, max(response_id) AS last_id, arg_max(fetched_at, response_id) AS last_accepted_at
      FROM s WHERE accepted GROUP BY symbol)
SELECT w.symbol, newest_ts,
       CAST(epoch((SELECT max(newest_ts) FROM newest)) - epoch(newest_ts) AS BIGINT) AS behind_seconds,
       cached_at, last_accepted_at,
       (SELECT count(*) FROM s WHERE s.symbol = w.symbol AND NOT accepted
          AND response_id > coalesce(last_id, -1)) AS n_refused
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL) w LEFT JOIN newest USING (symbol)
LEFT JOIN quote_cache USING (symbol) LEFT JOIN a USING (symbol)"""
