"""Screening and flattening of the edge-case documents, one built message each."""
import math

import pytest

from barwise.operators import decode
from helpers import collect_sorted, messages, quote_doc

BAR_A = ("2024-01-02 09:35:00", ["100.0000", "102.5000", "99.7500", "102.0000", "1500"])
BAR_B = ("2024-01-02 09:30:00", ["99.5000", "100.5000", "99.0000", "100.0000", "1200"])

# Documents made up for the test, including deliberately corrupted ones.
CASES = {
    1: quote_doc("AAA", [BAR_A, BAR_B]),
    2: '{"Information": "daily rate limit reached"}',
    3: '{"Information": "rate limit", "Error Message": "x"}',
    4: '{"Error Message": null}',
    5: '{"Information": "Rate Limit"}',
    6: "{}",
    7: "{bad",
    8: quote_doc("AAA", [BAR_A], meta=False),
    9: '{"Meta Data": {"2. Symbol": "AAA"}}',
    10: quote_doc("AAA", []),
    11: quote_doc("AAA", [("2024-01-02 09:40:00", ["1", "2", "0.5", "x", "10"]),
                          ("2024-01-02 09:45:00", ["1", "2", "0.5", "NaN", "10"]),
                          ("2024-01-02 09:50:00", ["1", "2", "0.5", ..., "10"])]),
    12: quote_doc("AAA", [("junk", ["1", "2", "0.5", "1.5", "10"])]),
    13: quote_doc("AAA", [("2024-01-02 09:40:00", ["1", "2", "0.5", "1.5", "16777217"])]),
    14: quote_doc("AAA", [("2024-01-02 09:40:00", ["1", "2", "0.5", "1.5", "10"]),
                          ("2024-01-02 09:40:00", ["1", "2", "0.5", "1.75", "11"])]),
}

SCREEN = {1: "ok", 2: "rate_limited", 3: "rate_limited", 4: "error", 5: "unrecognized",
          6: "empty", 7: "malformed", 8: "unrecognized", 9: "unrecognized", 10: "ok", 11: "ok",
          12: "ok", 13: "ok", 14: "ok"}

LENIENT_ROWS = {1: 2, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 1, 9: 0, 10: 0, 11: 3, 12: 1, 13: 1,
                14: 2}

STRICT_REJECT = {2: "missing_symbol", 3: "missing_symbol", 4: "missing_symbol",
                 5: "missing_symbol", 6: "missing_symbol", 7: "malformed_json",
                 8: "missing_symbol", 9: "missing_series", 11: "bad_number", 12: "bad_timestamp"}


@pytest.fixture(scope="module")
def case_messages(spark):
    return messages(spark, [CASES[i] for i in sorted(CASES)], start_offset=1)


def test_lenient_row_counts(case_messages):
    rows = decode.decode_bars(case_messages).groupBy("offset").count().collect()
    got = {r["offset"]: r["count"] for r in rows}
    assert {i: got.get(i, 0) for i in CASES} == LENIENT_ROWS


def test_lenient_values(case_messages):
    bars = decode.decode_bars(case_messages)
    no_meta = bars.where("offset = 8").collect()[0]
    assert no_meta["symbol"] is None
    assert [r["close"] for r in bars.where("offset = 11").orderBy("pos").collect()] == [None] * 3
    junk = bars.where("offset = 12").collect()[0]
    assert junk["ts"] is None and junk["ts_text"] == "junk"
    assert bars.where("offset = 13").collect()[0]["volume"] == 16777217.0
    assert [r["pos"] for r in bars.where("offset = 1").orderBy("pos").collect()] == [0, 1]


def test_float32_values(case_messages):
    bars = decode.decode_bars_float32(case_messages)
    assert bars.where("offset = 13").collect()[0]["volume"] == 16777216.0
    closes = [r["close"] for r in bars.where("offset = 11").orderBy("pos").collect()]
    assert closes[0] is None and math.isnan(closes[1]) and closes[2] is None


def test_strict_rejects_and_deliveries(case_messages):
    rejects = decode.reject_bad_bars(case_messages).collect()
    got = {}
    for r in rejects:
        got.setdefault(r["offset"], set()).add(r["reason"])
    assert {k: v.pop() for k, v in got.items()} == STRICT_REJECT
    dels = decode.decode_deliveries(case_messages)
    counts = {r["offset"]: r["count"] for r in dels.groupBy("offset").count().collect()}
    assert counts == {1: 2, 13: 1, 14: 1}
    later = dels.where("offset = 14").collect()[0]
    assert later["close"] == 1.75 and later["pos"] == 1


def test_parse_status(case_messages):
    got = dict(collect_sorted(decode.parse_messages(case_messages), "offset", "status"))
    assert got[1] == "ok" and got[7] == "malformed_json" and got[9] == "missing_series"
    assert got[8] == "missing_symbol" and got[10] == "ok"
    n = dict(collect_sorted(decode.parse_messages(case_messages), "offset", "n_entries"))
    assert n[14] == 2 and n[10] == 0 and n[9] == 0


def test_fail_mode(spark, case_messages):
    with pytest.raises(decode.StrictDecodeError, match="reason="):
        decode.strict_decode_or_fail(case_messages)
    clean = messages(spark, [CASES[1], CASES[14]])
    assert decode.strict_decode_or_fail(clean).count() == 3


def test_number_and_time_rules(spark):
    # Made-up leaves covering the accepted and refused spellings of numbers.
    leaves = ["1", "-2.5", "+3", "1e5", "1.5E-3", "NaN", "", "-", "None", "1,204.5000", "1e999",
              " 1", "Infinity"]
    bars = [(f"2024-01-02 09:{i:02d}:00", ["1", "1", "1", v, "1"]) for i, v in enumerate(leaves)]
    keys = ["2025-04-31 09:30:00", "2025-03-05 9:30", "2024-02-29 10:00:00", "2025-02-29 10:00:00",
            "2025-03-05T09:30:00"]
    bars += [(k, ["1", "1", "1", "1", "1"]) for k in keys]
    out = decode.decode_bars(messages(spark, [quote_doc("AAA", bars)])).orderBy("pos").collect()
    closes = [r["close"] for r in out[:len(leaves)]]
    assert closes[:5] == [1.0, -2.5, 3.0, 100000.0, 0.0015]
    assert closes[5:] == [None] * (len(leaves) - 5)
    times = [r["ts"] for r in out[len(leaves):]]
    assert [t is not None for t in times] == [False, False, True, False, False]


def test_one_parse_per_message(case_messages):
    plan = decode.decode_deliveries(case_messages)._jdf.queryExecution().executedPlan().toString()
    # The second parse is the branch for documents whose series has an odd entry.
    assert plan.count("from_json(") == 2
    assert plan.count("from_json(ArrayType") + plan.count("from_json(StructField") == 2
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_symbol_is_read_once_per_message(case_messages):
    for decoded in (decode.decode_bars(case_messages), decode.decode_bars_float32(case_messages)):
        after_explode, _, before = decoded._jdf.queryExecution().optimizedPlan().toString().partition("Generate ")
        assert "variant_get" not in after_explode and "2. Symbol" in before


def test_type_mismatch_is_not_malformed(spark):
    # Made-up documents: well-formed objects with a value of the wrong type.
    from pyspark.sql import functions as F

    from barwise.functions.documents import document_symbol, message_status, parse_document
    series = '"Time Series (5min)": {"2025-03-05 09:30:00": {"1. open": "1.0"}}'
    healthy = '{"Meta Data": {"2. Symbol": "ABCD"}, %s}' % series
    texts = ['{"Meta Data": "x", %s}' % series, '{"Meta Data": {"2. Symbol": "ABCD"}, "Time Series (5min)": "none"}',
             '{"Meta Data": {"2. Symbol": "ABCD"}, %s}' % series, '{"Meta Data": {"2. Sym',
             healthy + " trailing", healthy + " {}", healthy + ", {}", "[%s]" % healthy, healthy + " \n"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    doc = parse_document(F.col("text"))
    got = rows.select("k", message_status(doc, document_symbol(doc)).alias("s")).orderBy("k").collect()
    assert [r["s"] for r in got] == ["missing_symbol", "missing_series", "ok", "malformed_json",
                                     *["malformed_json"] * 4, "ok"]


def test_odd_entry_leaves_the_other_bars(spark):
    # Made-up document: one series entry is a string, a valid one follows.
    good = '"2025-03-05 09:30:00": {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "1.5", "5. volume": "10"}'
    text = '{"Meta Data": {"2. Symbol": "ABCD"}, "Time Series (5min)": {"2025-03-05 09:35:00": "odd", %s}}' % good
    msgs = messages(spark, [text])
    assert collect_sorted(decode.decode_bars(msgs), "pos", "close") == [(0, None), (1, 1.5)]
    assert collect_sorted(decode.decode_deliveries(msgs), "pos", "close") == [(1, 1.5)]
    assert [r["reason"] for r in decode.reject_bad_bars(msgs).collect()] == ["bad_number"]


def test_trailing_newline_is_no_value(spark):
    from pyspark.sql import functions as F

    from barwise.functions.values import is_bar_time, is_number
    row = spark.range(1).select(is_number(F.lit("1.5\n")), is_number(F.lit("1.5")), is_bar_time(F.lit("2025-03-05 09:30:00\n")),
                                is_bar_time(F.lit("2025-03-05 09:30:00"))).first()
    assert list(row) == [False, True, False, True]


def test_range_end_with_a_fraction():
    from datetime import datetime

    from barwise.sources.tables import _time_text
    assert _time_text(datetime(2025, 3, 5, 9, 30, 0, 5)) == "2025-03-05 09:30:01"
    assert _time_text(datetime(2025, 3, 5, 9, 30)) == "2025-03-05 09:30:00"
