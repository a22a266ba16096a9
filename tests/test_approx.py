"""Sketch-based jobs against exact brute-force answers on the landed tables."""
import math

import numpy as np

from barwise import catalog
from barwise.operators import decode, series
from barwise.sources.tables import read_messages, read_store_bars


def test_distinct_bar_estimate(spark, sf001):
    got = {r["symbol"]: r for r in catalog.approx_distinct_bars(spark, sf001).collect()}
    d = decode.decode_deliveries(read_messages(spark, sf001)).toPandas()
    for sym, g in d.groupby("symbol"):
        exact = g["ts"].nunique()
        est = got[sym]["n_bars_est"]
        assert got[sym]["n_deliveries"] == len(g)
        assert abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_median_return_rank(spark, sf001):
    returns = series.bar_returns(read_store_bars(spark, sf001))
    got = {r["symbol"]: r for r in series.approx_median_return(returns).collect()}
    pdf = returns.toPandas()
    for sym, g in pdf.groupby("symbol"):
        v = np.sort(g["bar_return"].dropna().values)
        if len(v) == 0:
            assert sym not in got
            continue
        n = len(v)
        assert got[sym]["n_returns"] == n
        target = math.ceil(0.5 * n)
        ranks = [i + 1 for i, x in enumerate(v) if x == got[sym]["median_return"]]
        assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)
