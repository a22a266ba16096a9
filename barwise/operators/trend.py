"""Seeded holdout split and a straight-line trend of close on time, per symbol.

The split is shuffled, not chronological: each symbol's bars are ranked by
the MD5 of a seeded text and the first ceil(0.2 n) form the test set.  The
hash is uniform, so the rank is found without sorting a whole symbol in
one task: rows are bucketed by the first hex digits of the hash, bucket
counts give each bucket's rank offset, and rows are ranked only inside
their bucket (a 1/4096 slice of a symbol); the rank decides membership
only in the one bucket per symbol that straddles the cut.

The fit is ordinary least squares with intercept, from the ``regr_*``
aggregates, which combine map-side and never gather a symbol's rows.
Predictions use the centered form ``y_mean + slope * (x - x_mean)``,
because epoch seconds near 1.7e9 lose digits in ``intercept + slope * x``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.values import bar_time_text, epoch_seconds

# Seed of the holdout hash and the share of bars held out for testing,
# as a fraction (1/5 = 0.2) so that ceil(0.2 n) is exact integer arithmetic.
SPLIT_SEED = 42
TEST_FRACTION = (1, 5)
# Leading hex digits of the hash that pick a bucket (16 ** 3 buckets).
BUCKET_DIGITS = 3


def split_hash(symbol, ts):
    """Lower-case hex MD5 of '<seed>|<symbol>|<YYYY-MM-DD HH:MM:SS>'."""
    return F.md5(F.concat_ws("|", F.lit(str(SPLIT_SEED)), symbol, bar_time_text(ts)))


def _test_rows(n):
    """ceil(n * num / den) in integers; 0.2 * 35 is 7.000000000000001 in floating point."""
    num, den = TEST_FRACTION
    return F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("bigint")


def holdout_split(bars: DataFrame) -> DataFrame:
    """Mark exactly ceil(0.2 n) bars of every symbol as test rows.

    Rows are the bars with a non-null close; n is their count per symbol.
    Rank is by the split hash ascending, ties by ts.  Columns: symbol, ts,
    close, is_test.
    """
    rows = (bars.where(F.col("close").isNotNull())
            .select("symbol", "ts", "close")
            .withColumn("_h", split_hash(F.col("symbol"), F.col("ts")))
            .withColumn("_b", F.substring("_h", 1, BUCKET_DIGITS)))
    counts = rows.groupBy("symbol", "_b").agg(F.count("*").alias("_nb"))
    w = Window.partitionBy("symbol").orderBy("_b")
    whole = Window.partitionBy("symbol")
    cuts = (counts
            .withColumn("_before", F.coalesce(
                F.sum("_nb").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_n", F.sum("_nb").over(whole))
            .withColumn("_k", _test_rows(F.col("_n"))))
    cuts = cuts.withColumn(
        "_state",
        F.when(F.col("_before") + F.col("_nb") <= F.col("_k"), F.lit("test"))
        .when(F.col("_before") >= F.col("_k"), F.lit("train"))
        .otherwise(F.lit("cut")))
    tagged = rows.join(cuts.select("symbol", "_b", "_before", "_k", "_state"), ["symbol", "_b"])
    # Rows are ranked inside their hash bucket (a small slice of a symbol);
    # only the bucket that straddles the cut needs the rank.
    wc = Window.partitionBy("symbol", "_b").orderBy("_h", "ts")
    ranked = tagged.withColumn("_r", F.row_number().over(wc))
    is_test = (F.when(F.col("_state") == F.lit("test"), F.lit(True))
               .when(F.col("_state") == F.lit("train"), F.lit(False))
               .otherwise(F.col("_before") + F.col("_r") <= F.col("_k")))
    return ranked.select("symbol", "ts", "close", is_test.alias("is_test"))


def trend_fit(split: DataFrame) -> DataFrame:
    """Least-squares line of close on epoch seconds over each symbol's training rows.

    One row per symbol with at least one training row.  With one training
    row, or all training times equal, the slope is 0 and the intercept the
    mean close.  Columns: symbol, n_train, slope, intercept, x_mean, y_mean.
    """
    train = split.where(~F.col("is_test")).select(
        "symbol", epoch_seconds(F.col("ts")).alias("x"), F.col("close").alias("y"))
    fit = train.groupBy("symbol").agg(
        F.regr_count("y", "x").alias("n_train"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.regr_avgx("y", "x").alias("x_mean"),
        F.regr_avgy("y", "x").alias("y_mean"))
    return fit.where(F.col("n_train") > 0).select(
        "symbol", F.col("n_train").cast("bigint").alias("n_train"),
        F.coalesce("_slope", F.lit(0.0)).alias("slope"),
        F.coalesce("_intercept", F.col("y_mean")).alias("intercept"),
        "x_mean", "y_mean")


def trend_predict(split: DataFrame, models: DataFrame) -> DataFrame:
    """Score every held-out bar with its symbol's trend; no future forecast.

    Columns: symbol, ts, x, actual, predicted.
    """
    test = split.where(F.col("is_test")).select(
        "symbol", "ts", epoch_seconds(F.col("ts")).alias("x"), F.col("close").alias("actual"))
    scored = test.join(models.select("symbol", "slope", "x_mean", "y_mean"), "symbol")
    return scored.select(
        "symbol", "ts", "x", "actual",
        (F.col("y_mean") + F.col("slope") * (F.col("x") - F.col("x_mean"))).alias("predicted"))


def prediction_series(predictions: DataFrame) -> DataFrame:
    """Actual versus predicted close per symbol, sorted by x: the prediction chart's data.

    Columns: symbol, x, actual, predicted (arrays of equal length).
    """
    packed = predictions.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("x", "actual", "predicted"))).alias("_s"))
    return packed.select("symbol", F.col("_s.x").alias("x"), F.col("_s.actual").alias("actual"),
                         F.col("_s.predicted").alias("predicted"))


# DuckDB statements of the same results, used by the tests as an
# independent statement of each result.  Each builder takes a statement
# of the input bars (symbol, ts, ..., close, ...).
def holdout_split_sql(bars: str) -> str:
    return f"""
WITH rows AS (SELECT symbol, ts, close FROM ({bars}) WHERE close IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY
                 md5(concat_ws('|', '42', symbol, strftime(ts, '%Y-%m-%d %H:%M:%S'))), ts) AS r,
                 count(*) OVER (PARTITION BY symbol) AS n FROM rows)
SELECT symbol, ts, close, r <= (n + 4) // 5 AS is_test FROM ranked"""


def trend_fit_sql(bars: str) -> str:
    return f"""
WITH train AS (SELECT symbol, epoch(ts) AS x, close AS y
               FROM ({holdout_split_sql(bars)}) WHERE NOT is_test),
fit AS (SELECT symbol, count(*) AS n_train, regr_slope(y, x) AS s, regr_intercept(y, x) AS i,
               avg(x) AS x_mean, avg(y) AS y_mean, var_pop(x) AS vx
        FROM train GROUP BY symbol)
SELECT symbol, n_train,
       CASE WHEN n_train = 1 OR vx = 0 THEN 0.0 ELSE s END AS slope,
       CASE WHEN n_train = 1 OR vx = 0 THEN y_mean ELSE i END AS intercept,
       x_mean, y_mean
FROM fit"""


def trend_predict_sql(bars: str) -> str:
    return f"""
WITH test AS (SELECT symbol, ts, epoch(ts) AS x, close AS actual
              FROM ({holdout_split_sql(bars)}) WHERE is_test),
m AS ({trend_fit_sql(bars)})
SELECT t.symbol, t.ts, t.x, t.actual, m.y_mean + m.slope * (t.x - m.x_mean) AS predicted
FROM test t JOIN m USING (symbol)"""


def prediction_series_sql(bars: str) -> str:
    return f"""
SELECT symbol, list(x ORDER BY x) AS x, list(actual ORDER BY x) AS actual,
       list(predicted ORDER BY x) AS predicted
FROM ({trend_predict_sql(bars)}) GROUP BY symbol"""


def _store_sql() -> str:
    from barwise.sources.tables import READ_PRICE_STORE_SQL
    return READ_PRICE_STORE_SQL


def _current_sql() -> str:
    from barwise.operators.decode import DECODE_DELIVERIES_SQL
    from barwise.operators.merge import current_bars_sql
    return current_bars_sql(DECODE_DELIVERIES_SQL)


HOLDOUT_SPLIT_SQL = holdout_split_sql(_store_sql())
TREND_FIT_SQL = trend_fit_sql(_store_sql())
TREND_PREDICT_SQL = trend_predict_sql(_store_sql())
PREDICTION_SERIES_SQL = prediction_series_sql(_store_sql())
TREND_FIT_CURRENT_SQL = trend_fit_sql(_current_sql())
