"""Per-symbol time-series analytics over typed bars.

Bars are unique on (symbol, ts) and are ordered by ts within each symbol;
symbols are independent.

Windows are partitioned by (symbol, trading date), not by symbol alone: a
date holds at most one bar per five-minute slot, so every window task is
bounded however long a history or however hot a symbol is, and a store
with few symbols still spreads over many tasks.  What crosses a date
boundary is carried in from a small per-(symbol, date) summary:

* the last non-null close before the date (for the carried-forward close
  of the bar return), and
* the closes of the last four bars before the date (for the five-row
  moving average).

The summaries are windowed per symbol over dates only, a few hundred rows
a year per symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.schemas import VALUE_COLUMNS
from barwise.session import materialize

# Rows in the moving average, counted in bars, not in time.
MOVING_WINDOW = 5
# Latest bars reported per symbol.
TAIL_ROWS = 5

_DAY = "_day"


def _in_day(bars: DataFrame) -> DataFrame:
    """Per-date window columns: position, running closes and the in-date frame sums."""
    w = Window.partitionBy("symbol", _DAY).orderBy("ts")
    frame = w.rowsBetween(-(MOVING_WINDOW - 1), 0)
    everything = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ff = F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (bars.withColumn(_DAY, F.to_date("ts"))
            .withColumn("_k", F.row_number().over(w) - 1)
            .withColumn("_n_day", F.count(F.lit(1)).over(everything))
            .withColumn("_ff", ff)
            .withColumn("_prev_ff", F.lag("_ff").over(w))
            .withColumn("_cnt", F.count("close").over(frame))
            .withColumn("_sum", F.sum("close").over(frame)))


def _carry_in(day_rows: DataFrame) -> DataFrame:
    """Per (symbol, date): last non-null close before the date and the closes of
    the last bars before it, oldest first."""
    halo = MOVING_WINDOW - 1
    tail = day_rows.where(F.col("_k") >= F.col("_n_day") - halo)
    summary = tail.groupBy("symbol", _DAY).agg(
        F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("_tail"),
        F.max_by("_ff", "ts").alias("_day_ff"))
    w = Window.partitionBy("symbol").orderBy(_DAY)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prior_tails = F.flatten(F.collect_list("_tail").over(w.rowsBetween(-halo, -1)))
    return summary.select(
        "symbol", _DAY,
        F.last("_day_ff", ignorenulls=True).over(before).alias("_carry_close"),
        F.transform(F.slice(F.reverse(prior_tails), 1, halo), lambda e: e["close"]).alias("_halo_rev"))


def _returns_and_average(bars: DataFrame) -> DataFrame:
    """Bars with the carried-forward close, bar return and moving average."""
    day_rows = _in_day(bars)
    carry = _carry_in(day_rows)
    j = day_rows.join(carry, ["symbol", _DAY])
    k = F.col("_k")
    carry_close = F.col("_carry_close")
    c = F.coalesce(F.col("_ff"), carry_close)
    prev_c = F.when(k == 0, carry_close).otherwise(F.coalesce(F.col("_prev_ff"), carry_close))
    ret = F.when(c.isNotNull() & prev_c.isNotNull() & (prev_c != F.lit(0.0)),
                 F.try_divide(c, prev_c) - F.lit(1.0))
    halo_rev = F.coalesce(F.col("_halo_rev"), F.array().cast("array<double>"))
    need = F.greatest(F.lit(MOVING_WINDOW - 1) - k, F.lit(0))
    # The closes carried in from earlier dates, newest first; only the
    # newest `need` of them fall inside the frame of this row.
    part = F.slice(halo_rev, 1, need)
    part_sum = F.aggregate(part, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0)))
    part_cnt = F.size(F.filter(part, lambda x: x.isNotNull()))
    full = (F.col("_cnt") + part_cnt) == F.lit(MOVING_WINDOW)
    # Within the date the frame sum runs oldest to newest; carried closes are older.
    avg = F.when(need == 0, F.col("_sum") / F.lit(float(MOVING_WINDOW))).otherwise(
        (part_sum + F.col("_sum")) / F.lit(float(MOVING_WINDOW)))
    moving = F.when(full & (F.size(part) == need), avg)
    return (j.withColumn("_c", c)
            .withColumn("bar_return", ret)
            .withColumn("moving_avg", moving))


def bar_returns(bars: DataFrame) -> DataFrame:
    """Per-bar return of the carried-forward close.

    bar_return = c / previous c - 1 where c is the last non-null close at or
    before the row; null on a symbol's first row, when either c is null or
    when the previous c is 0.  Night and weekend gaps are crossed.
    Columns: symbol, ts, close, bar_return.
    """
    return _returns_and_average(bars.select("symbol", "ts", "close")).select(
        "symbol", "ts", "close", "bar_return")


def moving_average(bars: DataFrame) -> DataFrame:
    """Five-bar moving average of close, counted in rows.

    Null unless the row and the four rows before it exist and all have a
    close.  Columns: symbol, ts, close, moving_avg.
    """
    return _returns_and_average(bars.select("symbol", "ts", "close")).select(
        "symbol", "ts", "close", "moving_avg")


def bar_analytics(bars: DataFrame) -> DataFrame:
    """Both derived columns in one pass: symbol, ts, close, bar_return, moving_avg."""
    return _returns_and_average(bars.select("symbol", "ts", "close")).select(
        "symbol", "ts", "close", "bar_return", "moving_avg")


def latest_rows(rows: DataFrame, n: int = TAIL_ROWS) -> DataFrame:
    """The n rows with the greatest ts of every symbol.

    First the latest n rows of every (symbol, date) are kept, with a window
    bounded by one date; the final ranking per symbol then runs on at most
    n rows per date of the symbol.  The input is read once.
    """
    wd = Window.partitionBy("symbol", F.to_date("ts")).orderBy(F.col("ts").desc())
    per_day = rows.withColumn("_r", F.row_number().over(wd)).where(F.col("_r") <= n)
    wr = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    return per_day.withColumn("_r", F.row_number().over(wr)).where(F.col("_r") <= n).drop("_r")


def latest_bars(bars: DataFrame) -> DataFrame:
    """The five latest bars of every symbol with close and moving average
    computed over the full history.  Columns: symbol, ts, close, moving_avg."""
    return latest_rows(moving_average(bars))


def mean_return(returns: DataFrame) -> DataFrame:
    """Mean of the non-null bar returns of every symbol (null when there are none).

    ``returns`` is the output of ``bar_returns``.  Columns: symbol, mean_return.
    """
    return returns.groupBy("symbol").agg(F.avg("bar_return").alias("mean_return"))


def _fields_long(bars: DataFrame) -> DataFrame:
    return bars.select("symbol", *VALUE_COLUMNS).unpivot(
        ["symbol"], VALUE_COLUMNS, "field", "value")


# Quartile fractions of the summary statistics.
QUARTILES = [0.25, 0.5, 0.75]
# Rank accuracy of the quantile sketches: a sketched value's rank is within
# n / SKETCH_ACCURACY of the asked rank.
SKETCH_ACCURACY = 10000
# Distance of the slice edges from a quantile, as a fraction of n: ten times the
# sketch's rank error, so a large group's quantile lies in a narrow slice.
_MARGIN = 10.0 / SKETCH_ACCURACY


def exact_quantiles(values: DataFrame, keys: list[str], probs: list[float] = QUARTILES,
                    statistics: tuple[Column, ...] = ()) -> DataFrame:
    """Exact interpolated quantiles (position q(n-1) of the sorted values) per group.

    No group's values are gathered in one task.  Edges from a mergeable sketch
    cut each group's whole range into slices, with a narrow one around each
    quantile.  The values are counted per slice, and only slices that hold a
    wanted position are counted per distinct value and ranked.
    ``values`` has the ``keys`` and a DOUBLE ``value`` column; nulls are
    skipped.  Returns the keys, ``q0``, ``q1``, ... in the order of ``probs``
    (null for a group without values) and the ``statistics``, further
    aggregates of the same pass.
    """
    edges = sorted(min(1.0, max(0.0, p + side)) for p in probs for side in (-_MARGIN, _MARGIN))
    groups = values.groupBy(*keys).agg(
        F.count("value").alias("_n"), F.percentile_approx("value", edges, SKETCH_ACCURACY).alias("_edges"), *statistics)
    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranks = [rank(position).cast("bigint") for position in positions for rank in (F.floor, F.ceil)]

    def holds(rank: Column) -> Column:
        return (F.col("_end") > rank) & (F.col("_end") - F.col("_c") <= rank)

    sliced = (values.where(F.col("value").isNotNull()).join(groups.select(*keys, "_n", "_edges"), keys)
              .withColumn("_slice", sum((F.col("value") > F.col("_edges")[i]).cast("int") for i in range(len(edges)))))
    by_slice = Window.partitionBy(*keys).orderBy("_slice")
    wanted = (sliced.groupBy(*keys, "_slice", "_n").agg(F.count("*").alias("_c"))
              .withColumn("_end", F.sum("_c").over(by_slice))
              .where(F.greatest(*[holds(rank) for rank in ranks]))
              .select(*keys, "_slice", (F.col("_end") - F.col("_c")).alias("_before")))
    by_value = Window.partitionBy(*keys, "_slice").orderBy("value")
    ranked = (sliced.join(wanted, [*keys, "_slice"])
              .groupBy(*keys, "_slice", "_before", "_n", "value").agg(F.count("*").alias("_c"))
              .withColumn("_end", F.col("_before") + F.sum("_c").over(by_value)))
    found = ranked.groupBy(*keys).agg(*[
        F.max(F.when(holds(rank), F.col("value"))).alias(f"_v{i}") for i, rank in enumerate(ranks)])
    quantiles = [(F.col(f"_v{2 * i}") + (F.col(f"_v{2 * i + 1}") - F.col(f"_v{2 * i}"))
                  * (position - F.floor(position))).alias(f"q{i}") for i, position in enumerate(positions)]
    return groups.join(found, keys, "left").select("*", *quantiles).drop(
        "_n", "_edges", *[f"_v{i}" for i in range(len(ranks))])


def _summary(long: DataFrame, keys: list[str]) -> DataFrame:
    v = F.col("value")
    statistics = (F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
                  F.min(v).alias("min"), F.max(v).alias("max"))
    return exact_quantiles(long, keys, statistics=statistics).select(
        *keys, "n", "mean", "std", "min", F.col("q0").alias("p25"), F.col("q1").alias("p50"),
        F.col("q2").alias("p75"), "max")


def describe_bars(bars: DataFrame) -> DataFrame:
    """Summary statistics per symbol and field, nulls skipped.

    n, mean, sample std, min, interpolated quartiles (position q(n-1) of the
    sorted values, exact, from ``exact_quantiles``) and max.  Columns:
    symbol, field, n, mean, std, min, p25, p50, p75, max.
    """
    return _summary(_fields_long(bars), ["symbol", "field"])


def describe_returns(returns: DataFrame) -> DataFrame:
    """Summary statistics of the per-bar returns of every symbol, nulls skipped.

    ``returns`` is the output of ``bar_returns``.  Columns: symbol, n, mean,
    std, min, p25, p50, p75, max (quartiles as in ``describe_bars``).  The
    returns are computed once, as the quartiles read them more than once.
    """
    return _summary(materialize(returns.select("symbol", F.col("bar_return").alias("value"))), ["symbol"])


# Regular session: five-minute bars starting 09:30 to 15:55, 78 per day.
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_SLOTS = 78


def session_gaps(bars: DataFrame) -> DataFrame:
    """Missing regular-session bars per symbol and trading date.

    For every (symbol, date) with at least one regular-session bar: the
    number of the 78 five-minute slots (09:30 to 15:55) that hold a bar,
    the number missing and the first missing slot.  Slots are generated
    per (symbol, date) and matched to the bars by an equi-join, so the
    work is bounded by 78 rows per symbol-date.  Columns: symbol,
    trade_date, n_present, n_missing, first_missing.
    """
    minute = F.hour("ts") * 60 + F.minute("ts")
    in_session = ((F.second("ts") == 0) & (minute >= SESSION_OPEN_MINUTE)
                  & (minute < SESSION_OPEN_MINUTE + 5 * SESSION_SLOTS) & (F.minute("ts") % 5 == 0))
    present = bars.where(in_session).select("symbol", F.to_date("ts").alias("trade_date"), "ts")
    days = present.groupBy("symbol", "trade_date").agg(F.count("*").alias("n_present"))
    opening = F.make_timestamp_ntz(F.year("trade_date"), F.month("trade_date"),
                                   F.dayofmonth("trade_date"), F.lit(9), F.lit(30), F.lit(0))
    slots = days.select("symbol", "trade_date", F.explode(F.sequence(
        opening, opening + F.expr(f"INTERVAL {5 * (SESSION_SLOTS - 1)} MINUTES"),
        F.expr("INTERVAL 5 MINUTES"))).alias("ts"))
    missing = slots.join(present, ["symbol", "trade_date", "ts"], "left_anti").groupBy(
        "symbol", "trade_date").agg(F.min("ts").alias("first_missing"))
    return days.join(missing, ["symbol", "trade_date"], "left").select(
        "symbol", "trade_date", "n_present",
        (F.lit(SESSION_SLOTS) - F.col("n_present")).alias("n_missing"), "first_missing")


# Rank accuracy of the approximate quartiles (see SKETCH_ACCURACY).
APPROX_ACCURACY = SKETCH_ACCURACY


def approx_describe_bars(bars: DataFrame) -> DataFrame:
    """Summary statistics with approximate quartiles for long histories.

    n, mean, std, min and max are exact; p25, p50 and p75 come from a
    mergeable quantile sketch, so no group ever holds all its values.
    """
    long = _fields_long(bars)
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], APPROX_ACCURACY)
    out = long.groupBy("symbol", "field").agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"), q.alias("_q"), F.max(v).alias("max"))
    return out.select(
        "symbol", "field", "n", "mean", "std", "min",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def approx_median_return(returns: DataFrame) -> DataFrame:
    """Approximate median of the non-null bar returns per symbol, with their exact count."""
    r = returns.where(F.col("bar_return").isNotNull())
    return r.groupBy("symbol").agg(
        F.count("bar_return").alias("n_returns"),
        F.percentile_approx("bar_return", 0.5, APPROX_ACCURACY).alias("median_return"))


def chart_series(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Chart-ready close series per symbol: times ascending and closes in the same order.

    With ``start`` and/or ``end`` (wall-clock times) only bars with
    start <= ts < end are packed; symbols with no such bar give no row.
    Columns: symbol, ts, close.
    """
    b = bars.select("symbol", "ts", "close")
    if start is not None:
        b = b.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        b = b.where(F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    packed = b.groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("ts", "close"))).alias("_s"))
    return packed.select("symbol", F.col("_s.ts").alias("ts"), F.col("_s.close").alias("close"))


def symbol_history(bars: DataFrame, symbol: str) -> DataFrame:
    """All bars of one symbol (exact match): ts and the five values."""
    return bars.where(F.col("symbol") == F.lit(symbol)).select("ts", *VALUE_COLUMNS)


def close_series(bars: DataFrame, symbol: str) -> DataFrame:
    """Bar times and closes of one symbol (exact match), nulls kept."""
    return bars.where(F.col("symbol") == F.lit(symbol)).select("ts", "close")


def price_chart(bars: DataFrame, symbol: str) -> DataFrame:
    """The close-price trace of one symbol: name, times ascending, closes in order."""
    one = chart_series(bars.where(F.col("symbol") == F.lit(symbol)))
    return one.select(F.col("symbol").alias("name"), "ts", "close")



# DuckDB statements of the same results, used by the tests as an
# independent statement of each result.  Each builder takes a statement
# of the input bars (symbol, ts, open, high, low, close, volume).
def bar_returns_sql(bars: str) -> str:
    return f"""
WITH bars AS ({bars}),
ff AS (SELECT symbol, ts, close,
              last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY ts
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM bars),
lagged AS (SELECT *, lag(c) OVER (PARTITION BY symbol ORDER BY ts) AS pc FROM ff)
SELECT symbol, ts, close,
       CASE WHEN c IS NULL OR pc IS NULL OR pc = 0 THEN NULL ELSE c / pc - 1 END AS bar_return
FROM lagged"""


def moving_average_sql(bars: str) -> str:
    return f"""
WITH bars AS ({bars})
SELECT symbol, ts, close,
       CASE WHEN count(close) OVER w = 5 THEN avg(close) OVER w END AS moving_avg
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""


def latest_bars_sql(bars: str) -> str:
    return f"""
SELECT symbol, ts, close, moving_avg FROM ({moving_average_sql(bars)})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) <= 5"""


def mean_return_sql(bars: str) -> str:
    return f"""
SELECT symbol, avg(bar_return) AS mean_return FROM ({bar_returns_sql(bars)}) GROUP BY symbol"""


def describe_bars_sql(bars: str) -> str:
    return f"""
WITH bars AS ({bars}),
long AS (SELECT symbol, 'open' AS field, open AS v FROM bars
         UNION ALL SELECT symbol, 'high', high FROM bars
         UNION ALL SELECT symbol, 'low', low FROM bars
         UNION ALL SELECT symbol, 'close', close FROM bars
         UNION ALL SELECT symbol, 'volume', volume FROM bars)
SELECT symbol, field, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY symbol, field"""


def chart_series_sql(bars: str, where: str = "TRUE") -> str:
    return f"""
SELECT symbol, list(ts ORDER BY ts) AS ts, list(close ORDER BY ts) AS close
FROM ({bars}) WHERE {where} GROUP BY symbol"""


def one_symbol_sql(bars: str, symbol: str, columns: str) -> str:
    return f"SELECT {columns} FROM ({bars}) WHERE symbol = '{symbol}'"


def price_chart_sql(bars: str, symbol: str) -> str:
    return f"""
SELECT symbol AS name, list(ts ORDER BY ts) AS ts, list(close ORDER BY ts) AS close
FROM ({bars}) WHERE symbol = '{symbol}' GROUP BY symbol"""


def _store_sql() -> str:
    from barwise.sources.tables import READ_PRICE_STORE_SQL
    return READ_PRICE_STORE_SQL


# Defaults of the one-symbol requests and of the ranged chart.
DEFAULT_SYMBOL = "QVXR"
DEFAULT_RANGE = ("2025-03-01 00:00:00", "2025-04-01 00:00:00")

BAR_RETURNS_SQL = bar_returns_sql(_store_sql())
MOVING_AVERAGE_SQL = moving_average_sql(_store_sql())
LATEST_BARS_SQL = latest_bars_sql(_store_sql())
MEAN_RETURN_SQL = mean_return_sql(_store_sql())
DESCRIBE_BARS_SQL = describe_bars_sql(_store_sql())
CHART_SERIES_SQL = chart_series_sql(_store_sql())
CHART_SERIES_RANGE_SQL = chart_series_sql(
    _store_sql(), f"ts >= TIMESTAMP '{DEFAULT_RANGE[0]}' AND ts < TIMESTAMP '{DEFAULT_RANGE[1]}'")
SYMBOL_HISTORY_SQL = one_symbol_sql(_store_sql(), DEFAULT_SYMBOL,
                                    "ts, open, high, low, close, volume")
CLOSE_SERIES_SQL = one_symbol_sql(_store_sql(), DEFAULT_SYMBOL, "ts, close")
SERVE_PRICE_CHART_SQL = price_chart_sql(_store_sql(), DEFAULT_SYMBOL)
ANALYZE_PRICES_SQL = f"""
SELECT l.symbol, l.ts, l.close, l.moving_avg, m.mean_return
FROM ({LATEST_BARS_SQL}) l LEFT JOIN ({MEAN_RETURN_SQL}) m USING (symbol)"""

DESCRIBE_RETURNS_SQL = f"""
SELECT symbol, count(bar_return) AS n, avg(bar_return) AS mean, stddev_samp(bar_return) AS std,
       min(bar_return) AS min, quantile_cont(bar_return, 0.25) AS p25,
       quantile_cont(bar_return, 0.5) AS p50, quantile_cont(bar_return, 0.75) AS p75,
       max(bar_return) AS max
FROM ({BAR_RETURNS_SQL}) GROUP BY symbol"""

SESSION_GAPS_SQL = f"""
WITH present AS (SELECT symbol, CAST(ts AS DATE) AS trade_date, ts FROM ({_store_sql()})
                 WHERE second(ts) = 0 AND minute(ts) % 5 = 0
                   AND hour(ts) * 60 + minute(ts) BETWEEN 570 AND 955),
days AS (SELECT symbol, trade_date, count(*) AS n_present FROM present GROUP BY ALL),
slots AS (SELECT symbol, trade_date,
                 unnest(generate_series(CAST(trade_date AS TIMESTAMP) + INTERVAL 570 MINUTE,
                                        CAST(trade_date AS TIMESTAMP) + INTERVAL 955 MINUTE,
                                        INTERVAL 5 MINUTE)) AS ts FROM days),
missing AS (SELECT s.symbol, s.trade_date, min(s.ts) AS first_missing FROM slots s
            WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = s.symbol AND p.ts = s.ts)
            GROUP BY ALL)
SELECT d.symbol, d.trade_date, d.n_present, 78 - d.n_present AS n_missing, m.first_missing
FROM days d LEFT JOIN missing m USING (symbol, trade_date)"""
