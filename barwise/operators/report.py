"""The per-symbol summary line: bar count, time range, mean return, latest
moving average and trend slope."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.series import MOVING_WINDOW, bar_analytics
from barwise.operators.trend import holdout_split, trend_fit


def symbol_report(bars: DataFrame) -> DataFrame:
    """One row per symbol with bars.

    Columns: symbol, n_bars, first_ts, last_ts, mean_return,
    last_moving_avg (moving average of the latest bar, may be null) and
    slope (trend slope in close per second; null without a model).
    The series part is one per-symbol aggregation (the latest moving
    average is a ``max_by`` on time), joined on symbol with the trend.
    """
    analytics = bar_analytics(bars)
    counts = analytics.groupBy("symbol").agg(
        F.count("*").alias("n_bars"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.avg("bar_return").alias("mean_return"),
        F.max_by("moving_avg", "ts").alias("last_moving_avg"))
    slopes = trend_fit(holdout_split(bars)).select("symbol", "slope")
    return (counts.join(slopes, "symbol", "left")
            .select("symbol", "n_bars", "first_ts", "last_ts", "mean_return", "last_moving_avg",
                    "slope"))


class RunningReport:
    """One symbol's report while the summaries of its trading dates change one at a time.

    A change takes the date's old share out of the totals and adds its new one, so its cost
    does not depend on how long the history is.
    """

    def __init__(self):
        self.dates: list[date] = []
        self.held: dict[date, dict] = {}
        self.n_bars = self.n_returns = 0
        self.returns = 0.0

    def _add_shares(self, dates: Iterable[date], sign: int) -> None:
        """Add or take out what the dates hold, with the return from the last close before each."""
        for day in dates:
            own, at = self.held[day], bisect_left(self.dates, day) - 1
            while at >= 0 and self.held[self.dates[at]]["last_close"] is None:
                at -= 1
            carried = self.held[self.dates[at]]["last_close"] if at >= 0 else None
            self.n_bars += sign * own["n_bars"]
            self.n_returns += sign * own["n_returns"]
            self.returns += sign * (own["returns"] or 0.0)
            if carried:
                # Bars before a date's first close repeat the carried one: returns of 0.
                self.n_returns += sign * (own["n_before_close"] + (own["first_close"] is not None))
                if own["first_close"] is not None:
                    self.returns += sign * (own["first_close"] / carried - 1)

    def change(self, summary: dict) -> None:
        """Take a new summary of a date in place of the one before, if any."""
        day = summary["date"]
        at = bisect_left(self.dates, day)
        known = day in self.held
        # The next date with a close, and those before it, have a return that starts from this one.
        end = at + known
        while end < len(self.dates) and self.held[self.dates[end]]["last_close"] is None:
            end += 1
        touched = self.dates[at:end + 1]
        self._add_shares(touched, -1)
        if not known:
            self.dates.insert(at, day)
            touched.append(day)
        self.held[day] = summary
        self._add_shares(touched, 1)

    def row(self) -> dict:
        closes: list[float | None] = []
        for day in reversed(self.dates):
            closes += self.held[day]["latest"]
            if len(closes) >= MOVING_WINDOW:
                break
        closes = closes[:MOVING_WINDOW]
        whole = len(closes) == MOVING_WINDOW and None not in closes
        return {"n_bars": self.n_bars, "last_ts": self.held[self.dates[-1]]["last_ts"],
                "mean_return": self.returns / self.n_returns if self.n_returns else None,
                "last_moving_avg": sum(closes) / MOVING_WINDOW if whole else None}


def reports_by_day(summaries: Iterable[dict], days: Iterable[date]) -> Iterator[dict]:
    """A symbol's report after each of the ascending ``days``, from its dates' summaries.

    A summary has the day from which it holds (``since``), its date, and what the bars of the
    date add to a report.
    """
    left = sorted(summaries, key=lambda s: (s["since"], s["date"]), reverse=True)
    report = RunningReport()
    for day in days:
        while left and left[-1]["since"] <= day:
            report.change(left.pop())
        if report.dates:
            yield {"day": day, **report.row()}


def symbol_report_sql(bars: str) -> str:
    """DuckDB statement of the same report over a statement of the input bars,
    used by the tests as an independent statement of the result."""
    from barwise.operators.series import bar_returns_sql, moving_average_sql
    from barwise.operators.trend import trend_fit_sql
    return f"""
WITH r AS ({bar_returns_sql(bars)}),
ma AS ({moving_average_sql(bars)}),
agg AS (SELECT symbol, count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
               avg(bar_return) AS mean_return FROM r GROUP BY symbol),
lastma AS (SELECT symbol, moving_avg AS last_moving_avg FROM ma
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1),
fit AS ({trend_fit_sql(bars)})
SELECT a.symbol, a.n_bars, a.first_ts, a.last_ts, a.mean_return, l.last_moving_avg, f.slope
FROM agg a LEFT JOIN lastma l USING (symbol) LEFT JOIN fit f USING (symbol)"""


def _store_sql() -> str:
    from barwise.sources.tables import READ_PRICE_STORE_SQL
    return READ_PRICE_STORE_SQL


SYMBOL_REPORT_SQL = symbol_report_sql(_store_sql())
