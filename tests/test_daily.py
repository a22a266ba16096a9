"""Daily bars, the day-by-day trend test and bars that can't be real."""
import datetime

import pytest
from barwise.plans.analysis import split_suspect_bars
from helpers import bars

SCHEMA = "symbol string, t string, open double, high double, low double, close double, volume double"


def typed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "symbol", "CAST(t AS TIMESTAMP_NTZ) AS ts", "open", "high", "low", "close", "volume")


def test_suspect_and_clean_bars(spark, workdir):
    # Made up for the test: the first reason that applies counts.
    faulty = {"missing_value": (None, 0.0, 1.0, 1.0, 1.0), "bad_price": (0.0, 0.0, 0.0, 0.0, -1.0),
              "bad_volume": (1.0, 1.0, 2.0, 1.0, -1.0), "bad_range": (1.0, 2.0, 1.0, 2.5, 0.0)}
    sound = ("sound", "2025-03-03 09:30:00", 1.0, 2.0, 1.0, 2.0, 0.0)
    rows = [(reason, "2025-03-03 09:30:00", *values) for reason, values in faulty.items()]
    suspects = split_suspect_bars(typed(spark, [*rows, sound]), workdir).collect()
    assert sorted((r.symbol, r.reason) for r in suspects) == sorted((reason, reason) for reason in faulty)
    assert [r.symbol for r in spark.read.parquet(f"{workdir}/clean_bars").collect()] == ["sound"]
