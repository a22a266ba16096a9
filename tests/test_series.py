"""Per-symbol analytics on small built series, and against pandas on the landed store."""
import math

import numpy as np
import pandas as pd
import pytest

from barwise.operators import series, trend
from barwise.operators.report import symbol_report
from barwise.sources.tables import read_store_bars
from helpers import bars, collect_sorted

AAA = [("AAA", f"2024-01-02 {t}", c) for t, c in
       [("09:30:00", 100.0), ("09:35:00", 102.0), ("09:40:00", 101.0), ("09:45:00", 105.0),
        ("09:50:00", 104.0), ("09:55:00", 108.0), ("10:00:00", 110.0)]]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_small_series_returns_and_average(spark):
    b = bars(spark, AAA)
    out = collect_sorted(series.bar_analytics(b), "ts", "bar_return", "moving_avg")
    exp_r = [None, 0.02, -0.009804, 0.039604, -0.009524, 0.038462, 0.018519]
    exp_m = [None, None, None, None, 102.4, 104.0, 105.6]
    assert all(close(r[1], e, 1e-4) for r, e in zip(out, exp_r))
    assert all(close(r[2], e) for r, e in zip(out, exp_m))
    mr = series.mean_return(series.bar_returns(b)).collect()[0]["mean_return"]
    assert close(mr, 0.016209, 1e-4)
    latest = [r[0].strftime("%H:%M") for r in collect_sorted(series.latest_bars(b), "ts")]
    assert latest == ["09:40", "09:45", "09:50", "09:55", "10:00"]


def test_describe_small_series(spark):
    d = {r["field"]: r for r in series.describe_bars(bars(spark, AAA)).collect()}["close"]
    assert d["n"] == 7 and close(d["mean"], 104.285714) and close(d["std"], 3.683942)
    assert (d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == (100, 101.5, 104, 106.5, 110)


def test_split_and_fit_small_series(spark):
    b = bars(spark, AAA)
    split = dict((r[0].strftime("%H:%M"), r[1]) for r in
                 collect_sorted(trend.holdout_split(b), "ts", "is_test"))
    assert sorted(k for k, v in split.items() if v) == ["09:30", "09:50"]
    m = trend.trend_fit(trend.holdout_split(b)).collect()[0]
    assert m["n_train"] == 5 and close(m["slope"], 0.00593023256, 1e-8)
    assert close(m["x_mean"], 1704188820) and close(m["y_mean"], 105.2)
    pred = dict((r[0].strftime("%H:%M"), r[1]) for r in collect_sorted(
        trend.trend_predict(trend.holdout_split(b), trend.trend_fit(trend.holdout_split(b))),
        "ts", "predicted"))
    assert close(pred["09:30"], 99.151163) and close(pred["09:50"], 106.267442)


def test_forward_fill_and_zero_close(spark):
    rows = [("Z", f"2024-01-02 09:{m:02d}:00", c) for m, c in
            zip([30, 35, 40, 45, 50], [10.0, None, 11.0, 0.0, 5.0])]
    out = collect_sorted(series.bar_analytics(bars(spark, rows)), "ts", "bar_return", "moving_avg")
    assert [r[1] for r in out] == [None, 0.0, pytest.approx(0.1), -1.0, None]
    assert [r[2] for r in out] == [None] * 5


def test_short_series(spark):
    four = [("F", f"2024-01-02 09:{m:02d}:00", 1.0 + m) for m in (30, 35, 40, 45)]
    assert [r[1] for r in collect_sorted(series.moving_average(bars(spark, four)), "ts",
                                         "moving_avg")] == [None] * 4
    assert series.latest_bars(bars(spark, four)).count() == 4
    two = [("T", "2024-01-02 09:30:00", 5.0), ("T", "2024-01-02 09:35:00", 7.0)]
    split = trend.holdout_split(bars(spark, two))
    m = trend.trend_fit(split).collect()[0]
    assert m["n_train"] == 1 and m["slope"] == 0.0
    p = trend.trend_predict(split, trend.trend_fit(split)).collect()[0]
    train_close = [r["close"] for r in split.collect() if not r["is_test"]][0]
    assert p["predicted"] == train_close
    one = [("O", "2024-01-02 09:30:00", 5.0)]
    d = {r["field"]: r for r in series.describe_bars(bars(spark, one)).collect()}["close"]
    assert d["std"] is None
    assert series.mean_return(series.bar_returns(bars(spark, one))).collect()[0][1] is None
    assert trend.trend_fit(trend.holdout_split(bars(spark, one))).count() == 0


def test_across_days_and_symbols(spark):
    # A Friday bar then a Monday bar are adjacent rows; history crosses many dates.
    rows = [("W", "2024-01-05 15:55:00", 10.0), ("W", "2024-01-08 09:30:00", 11.0)]
    rows += [("M", f"2024-01-{d:02d} 09:30:00", float(d)) for d in range(2, 12)]
    rows += [("M", "2024-01-12 09:30:00", None), ("M", "2024-01-13 09:30:00", 20.0)]
    b = bars(spark, rows)
    got = {(r[0], r[1].day): (r[2], r[3]) for r in
           collect_sorted(series.bar_analytics(b), "symbol", "ts", "bar_return", "moving_avg")}
    assert got[("W", 8)][0] == pytest.approx(0.1)
    assert got[("M", 6)][1] == pytest.approx(4.0)
    assert got[("M", 11)][1] == pytest.approx(9.0)
    assert got[("M", 12)] == (0.0, None)
    assert got[("M", 13)][0] == pytest.approx(20.0 / 11.0 - 1)
    alone = {(r[0], r[1].day): (r[2], r[3]) for r in collect_sorted(
        series.bar_analytics(b.where("symbol = 'M'").repartition(3)), "symbol", "ts",
        "bar_return", "moving_avg")}
    assert all(got[k] == v for k, v in alone.items())


def _pandas_expected(bp):
    out = []
    for s, g in bp.sort_values(["symbol", "ts"]).groupby("symbol"):
        c = g["close"].ffill()
        prev = c.shift(1)
        r = np.where(prev.isna() | c.isna() | (prev == 0), np.nan, c / prev - 1)
        out.append(pd.DataFrame({"symbol": s, "ts": g["ts"].values, "r": r,
                                 "ma": g["close"].rolling(5).mean().values}))
    return pd.concat(out)


def test_against_pandas_on_store(spark, sf001):
    b = read_store_bars(spark, sf001)
    got = series.bar_analytics(b).toPandas()
    exp = _pandas_expected(b.toPandas())
    m = got.merge(exp, on=["symbol", "ts"])
    assert len(m) == len(got) == len(exp)
    assert np.allclose(m["bar_return"].astype(float), m["r"], equal_nan=True, atol=1e-12)
    assert np.allclose(m["moving_avg"].astype(float), m["ma"], equal_nan=True, atol=1e-9)


def test_split_is_exact_and_disjoint(spark, sf001):
    s = trend.holdout_split(read_store_bars(spark, sf001)).toPandas()
    for _, g in s.groupby("symbol"):
        assert g["is_test"].sum() == math.ceil(len(g) / 5)
    assert not s.duplicated(["symbol", "ts"]).any()


def test_fit_against_polyfit(spark, sf001):
    split = trend.holdout_split(read_store_bars(spark, sf001))
    models = {r["symbol"]: r for r in trend.trend_fit(split).collect()}
    train = split.where("NOT is_test").toPandas()
    for sym, g in train.groupby("symbol"):
        x = g["ts"].astype("int64") / 1e9
        if len(g) > 1:
            slope = np.polyfit(x - x.mean(), g["close"], 1)[0]
        else:
            slope = 0.0
        assert close(models[sym]["slope"], slope, 1e-9)


def test_report_columns(spark, sf001):
    r = symbol_report(read_store_bars(spark, sf001))
    assert r.columns == ["symbol", "n_bars", "first_ts", "last_ts", "mean_return",
                         "last_moving_avg", "slope"]
    assert r.count() == read_store_bars(spark, sf001).select("symbol").distinct().count()


def test_approx_quartiles_are_values_near_rank(spark, sf001):
    b = read_store_bars(spark, sf001)
    approx = {(r["symbol"], r["field"]): r for r in series.approx_describe_bars(b).collect()}
    pdf = b.toPandas()
    for (sym, field), r in approx.items():
        v = np.sort(pdf[pdf.symbol == sym][field].dropna().values)
        n = len(v)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_windows_are_partitioned(spark, sf001):
    plan = series.bar_analytics(read_store_bars(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan


def test_exact_quantiles_on_large_groups(spark):
    from pyspark.sql import functions as F
    # Made-up values: one large group with heavy ties, one of a few
    # thousand values, one tiny group, and nulls.
    big = spark.range(200000).select(F.lit("A").alias("symbol"),
                                     (F.col("id") % 997 * 0.5 + F.when(F.col("id") % 5 == 0, 1e6)
                                      .otherwise(0.0)).alias("value"))
    mid = spark.range(6001).select(F.lit("B").alias("symbol"),
                                   F.sin(F.col("id").cast("double")).alias("value"))
    tiny = spark.createDataFrame([("C", 3.0), ("C", 1.0), ("C", None)], "symbol string, value double")
    vals = big.unionByName(mid).unionByName(tiny)
    got = {r["symbol"]: r for r in series.exact_quantiles(vals, ["symbol"]).collect()}
    pdf = vals.toPandas().dropna()
    for sym, g in pdf.groupby("symbol"):
        exp = np.quantile(g["value"].values, [0.25, 0.5, 0.75])
        for i, e in enumerate(exp):
            assert close(got[sym][f"q{i}"], e, 1e-12)
