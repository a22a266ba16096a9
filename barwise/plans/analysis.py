"""Analysis and report jobs: rerunnable batch jobs that overwrite their result tables.

Each job reads bars, computes its results with the operators, writes the
results under an output folder (overwriting earlier runs) and returns the
rows the caller asked for, read back from the written tables.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions.values import utc_date
from barwise.operators.decode import strict_entries, deliveries_of
from barwise.operators.merge import delivery_order_columns
from barwise.operators.monitoring import bar_faults
from barwise.operators.report import reports_by_day, symbol_report
from barwise.operators.series import MOVING_WINDOW, bar_analytics, describe_bars, latest_rows, mean_return
from barwise.session import materialize
from barwise.operators.trend import holdout_split, prediction_series, trend_fit, trend_predict
from barwise.schemas import ORDER_COLUMNS
from barwise.sources.bar_table import BarTable
from barwise.sources.dated_table import name_for


def _overwrite(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def analyze_prices(spark: SparkSession, bars: DataFrame, out: str) -> DataFrame:
    """The analysis job for every symbol.

    Writes summary statistics per symbol and field, and bar returns with
    moving averages over the full history; returns the five latest bars of
    every symbol with its mean return (columns: symbol, ts, close,
    moving_avg, mean_return).
    """
    out = out.rstrip("/")
    _overwrite(describe_bars(bars), f"{out}/describe")
    analytics = _overwrite(bar_analytics(bars), f"{out}/bar_analytics")
    means = mean_return(analytics)
    latest = latest_rows(analytics.select("symbol", "ts", "close", "moving_avg"))
    result = latest.join(means, "symbol", "left").select(
        "symbol", "ts", "close", "moving_avg", "mean_return")
    return _overwrite(result, f"{out}/latest_bars")


def predict_prices(spark: SparkSession, bars: DataFrame, out: str) -> DataFrame:
    """The trend job for every symbol.

    Seeded holdout split, one model row per symbol, predictions for the
    held-out bars and the actual-versus-predicted chart data.  Returns the
    predictions (columns: symbol, ts, x, actual, predicted).
    """
    out = out.rstrip("/")
    split = _overwrite(holdout_split(bars), f"{out}/split")
    models = _overwrite(trend_fit(split), f"{out}/models")
    predictions = _overwrite(trend_predict(split, models), f"{out}/predictions")
    _overwrite(prediction_series(predictions), f"{out}/prediction_chart")
    return predictions


def split_suspect_bars(bars: DataFrame, out: str) -> DataFrame:
    """Write bars with a fault and sound bars to a table each; returns the former with their reason."""
    checked = materialize(bar_faults(bars))
    _overwrite(checked.where("reason IS NULL").drop("reason"), f"{out}/clean_bars")
    return _overwrite(checked.where("reason IS NOT NULL"), f"{out}/suspect_bars")


def refresh_report(spark: SparkSession, messages: DataFrame, store_bars: DataFrame,
                   store_path: str, out: str) -> DataFrame:
    """Rerunnable report refresh.

    Loads every message into the last-write store at ``store_path``
    (seeded once with ``store_bars``), recomputes the per-symbol
    report from the full history and overwrites the report table.
    """
    table = BarTable(spark, store_path, "last")
    table.seed(store_bars)
    table.merge(delivery_order_columns(deliveries_of(strict_entries(messages))))
    return _overwrite(symbol_report(table.bars()), f"{out.rstrip('/')}/symbol_report")


def _close_versions(store_bars: DataFrame, deliveries: DataFrame, first_day: Column) -> DataFrame:
    """Each bar's closes over time: symbol, ts, close, the day it appears and the day it is replaced."""
    d = delivery_order_columns(deliveries).withColumn("since", utc_date(F.col("ord_timestamp")))
    delivered = d.groupBy("symbol", "ts", "since").agg(
        F.max_by(F.struct("close"), F.struct(*ORDER_COLUMNS)).alias("_v")).select(
        "symbol", "ts", "since", F.col("_v.close").alias("close"), F.lit(1).alias("_source"))
    stored = store_bars.select("symbol", "ts", first_day.alias("since"), "close", F.lit(0).alias("_source"))
    versions = Window.partitionBy("symbol", "ts").orderBy("since", "_source")
    # A store row gives way to a delivery of the first day; an unchanged close is no new version.
    return (delivered.unionByName(stored)
            .withColumn("_next", F.lead("since").over(versions))
            .where(F.col("_next").isNull() | (F.col("_next") > F.col("since")))
            .withColumn("_same", F.lag(F.struct("close")).over(versions) == F.struct("close"))
            .where(~F.coalesce("_same", F.lit(False)))
            .select("symbol", "ts", "close", "since", F.lead("since").over(versions).alias("until")))


def _date_summaries(versions: DataFrame) -> DataFrame:
    """One row per symbol, trading date and day on which a bar of that date changed.

    It holds what a report needs of the date: the bars, the returns between closes inside the
    date, its first and last known close, and its latest bars.
    """
    dated = versions.withColumn("date", F.to_date("ts"))
    changes = F.collect_set("since").over(Window.partitionBy("symbol", "date"))
    valid = dated.withColumn("_changes", changes).select("symbol", "date", "ts", "close", F.explode(F.filter(
        "_changes", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))).alias("since"))
    in_date = Window.partitionBy("symbol", "date", "since").orderBy("ts")
    known = F.last("close", ignorenulls=True)
    bars = (valid.withColumn("_c", known.over(in_date))
            .withColumn("_previous", known.over(in_date.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_return", F.try_divide("_c", "_previous") - 1))
    return bars.groupBy("symbol", "date", "since").agg(
        F.count("*").alias("n_bars"), F.max("ts").alias("last_ts"),
        F.sum("_return").alias("returns"), F.count("_return").alias("n_returns"),
        F.count_if(F.col("_c").isNull()).alias("n_before_close"),
        F.min_by("_c", F.when(F.col("_c").isNotNull(), F.col("ts"))).alias("first_close"),
        F.max_by("_c", "ts").alias("last_close"),
        F.slice(F.sort_array(F.collect_list(F.struct("ts", "close")), asc=False), 1, MOVING_WINDOW)["close"].alias("latest"))


def daily_reports(store_bars: DataFrame, deliveries: DataFrame, days: DataFrame) -> DataFrame:
    """The per-symbol summary after each day of deliveries, for every day at once.

    A bar's value after day d is its last delivery on or before d (or the
    store value).  Bars are summarised per trading date, anew only for days
    that change a bar of the date; running totals per symbol then take each
    new summary in place of the old one, so the work grows with the changes.
    Columns: day, symbol, n_bars, last_ts, mean_return, last_moving_avg.
    ``days`` (column ``_day``) are the report days.
    """
    # One value per day of the topic.
    report_days = sorted(r[0] for r in days.distinct().collect())
    schema = "day date, symbol string, n_bars bigint, last_ts timestamp_ntz, mean_return double, last_moving_avg double"
    if not report_days:
        return store_bars.sparkSession.createDataFrame([], schema)
    summaries = _date_summaries(_close_versions(store_bars, deliveries, F.lit(report_days[0])))

    def replay(group: pa.Table) -> pa.Table:
        symbol = group["symbol"][0].as_py()
        rows = [{"symbol": symbol, **row} for row in reports_by_day(group.to_pylist(), report_days)]
        return pa.Table.from_pylist(rows, pa.schema([
            ("day", pa.date32()), ("symbol", pa.string()), ("n_bars", pa.int64()), ("last_ts", pa.timestamp("us")),
            ("mean_return", pa.float64()), ("last_moving_avg", pa.float64())]))

    # A symbol has one row per trading date and day on which it changed, however many bars it has.
    return summaries.groupBy("symbol").applyInArrow(replay, schema)


def report_refresh_cycles(spark: SparkSession, messages: DataFrame, store_bars: DataFrame,
                          out: str) -> DataFrame:
    """Replay the report refresh day by day over the topic.

    All days are computed and written in one job, each as its own partition of the report
    history (a rerun overwrites them).  The current report is a table named after its
    location; it is pointed to each day's report in turn, which copies nothing.
    """
    out = out.rstrip("/")
    days = messages.select(utc_date(F.col("timestamp")).alias("_day")).distinct()
    reports = daily_reports(store_bars, deliveries_of(strict_entries(messages)), days)
    (reports.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(f"{out}/report_history"))
    history = spark.read.schema(reports.schema).parquet(f"{out}/report_history")
    name = name_for(out, "report")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reports.schema.fields if f.name != "day")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{out}/report'")
    for (day,) in history.select("day").distinct().orderBy("day").collect():
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{out}/report_history/day={day}'")
    spark.catalog.refreshTable(name)
    return history.select("day", "symbol", "n_bars", "last_ts", "mean_return", "last_moving_avg")


# DuckDB statements of the same results, used by the tests as an
# independent statement of each result (tables registered as views).
def _sql_inputs():
    from barwise.operators.decode import DECODE_DELIVERIES_SQL
    from barwise.operators.merge import upsert_latest_sql
    from barwise.operators.report import symbol_report_sql
    from barwise.sources.tables import READ_PRICE_STORE_SQL
    return READ_PRICE_STORE_SQL, DECODE_DELIVERIES_SQL, upsert_latest_sql, symbol_report_sql


_STORE_SQL, _DELIVERIES_SQL, _upsert_sql, _report_sql = _sql_inputs()

REFRESH_REPORT_SQL = _report_sql(_upsert_sql(_STORE_SQL, _DELIVERIES_SQL))

_SQL_UTC_DATE = ('CAST(make_timestamp(CAST(floor(epoch("timestamp") / 86400) * 86400 * 1000000 '
                 'AS BIGINT)) AS DATE)')

REPORT_REFRESH_CYCLES_SQL = f"""
WITH days AS (SELECT DISTINCT {_SQL_UTC_DATE} AS day FROM quote_messages),
u AS (SELECT symbol, ts, close, 0 AS src, CAST(NULL AS DATE) AS dday,
             CAST(NULL AS TIMESTAMPTZ) AS "timestamp", CAST(NULL AS INTEGER) AS "partition",
             CAST(NULL AS BIGINT) AS "offset", CAST(NULL AS INTEGER) AS pos FROM ({_STORE_SQL})
      UNION ALL
      SELECT symbol, ts, close, 1, {_SQL_UTC_DATE}, "timestamp", "partition", "offset", pos
      FROM ({_DELIVERIES_SQL})),
snap AS (SELECT days.day, u.symbol, u.ts, u.close FROM days JOIN u ON u.src = 0 OR u.dday <= days.day
         QUALIFY row_number() OVER (PARTITION BY days.day, u.symbol, u.ts ORDER BY u.src DESC,
             u."timestamp" DESC, u."partition" DESC, u."offset" DESC, u.pos DESC) = 1),
ff AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY day, symbol ORDER BY ts
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM snap),
lg AS (SELECT *, lag(c) OVER (PARTITION BY day, symbol ORDER BY ts) AS pc,
              CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS ma,
              row_number() OVER (PARTITION BY day, symbol ORDER BY ts DESC) AS rd
       FROM ff WINDOW w AS (PARTITION BY day, symbol ORDER BY ts
                            ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT day, symbol, count(*) AS n_bars, max(ts) AS last_ts,
       avg(CASE WHEN c IS NULL OR pc IS NULL OR pc = 0 THEN NULL ELSE c / pc - 1 END) AS mean_return,
       max(CASE WHEN rd = 1 THEN ma END) AS last_moving_avg
FROM lg GROUP BY day, symbol"""
