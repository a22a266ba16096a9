"""Property tests: the date-partitioned windows equal a whole-history computation."""
import datetime

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwise.operators import series

START = datetime.datetime(2024, 1, 1, 9, 30)

# One symbol's bars: a few per date over several dates, so that the five-row
# frame and the carried close often reach back across one or more dates.
bar_lists = st.lists(
    st.tuples(st.integers(0, 9), st.integers(0, 3),
              st.one_of(st.none(), st.just(0.0), st.floats(1, 100, allow_nan=False))),
    min_size=1, max_size=30)


def _frame(rows):
    seen, out = set(), []
    for day, slot, close in rows:
        ts = START + datetime.timedelta(days=day, minutes=5 * slot)
        if ts not in seen:
            seen.add(ts)
            out.append(("S", ts, close))
    pdf = pd.DataFrame(out, columns=["symbol", "ts", "close"]).sort_values("ts")
    pdf["close"] = pdf["close"].astype(float)
    return pdf


def _expected(pdf):
    c = pdf["close"].ffill()
    prev = c.shift(1)
    r = np.where(prev.isna() | c.isna() | (prev == 0), np.nan, c / prev - 1)
    return r, pdf["close"].rolling(5).mean().values


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bar_lists)
def test_windows_match_whole_history(spark, rows):
    pdf = _frame(rows)
    df = spark.createDataFrame(pdf, "symbol string, ts timestamp_ntz, close double")
    got = series.bar_analytics(df).toPandas().sort_values("ts")
    exp_r, exp_m = _expected(pdf)
    assert np.allclose(got["bar_return"].astype(float).values, exp_r, equal_nan=True)
    assert np.allclose(got["moving_avg"].astype(float).values, exp_m, equal_nan=True)
    latest = series.latest_rows(df, 5).toPandas()
    assert sorted(latest["ts"]) == sorted(pdf["ts"])[-5:]


values = st.floats(allow_nan=False, allow_infinity=False, width=64)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 200), values, values),
                     min_size=1, max_size=40))
def test_encode_then_decode_is_identity(spark, rows):
    from barwise.operators import decode
    seen, data = set(), []
    for sym, slot, a, b in rows:
        ts = START + datetime.timedelta(minutes=5 * slot)
        if (sym, ts) not in seen:
            seen.add((sym, ts))
            data.append((f"S{sym}", ts, a, b, a, b, a))
    df = spark.createDataFrame(
        data, "symbol string, ts timestamp_ntz, open double, high double, low double, "
              "close double, volume double")
    back = decode.encode_bars_roundtrip(df)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
