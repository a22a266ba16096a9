"""Jobs over a small folder of tables made up here, with the rows they must return."""
import datetime
import tempfile

import pytest
from pyspark.sql import Row

from barwise import catalog
from barwise.streaming.jobs import print_row
from helpers import bars, collect_sorted, messages, quote_doc, responses

T1, T2 = "2025-03-04 09:30:00", "2025-03-04 09:35:00"
TIME1, TIME2 = (datetime.datetime.fromisoformat(t) for t in (T1, T2))
DOCS = [quote_doc("QVXR", [(T2, ["12"] * 5)]), quote_doc("QVXR", [("junk", ["1"] * 5)]), '{"Note": "x"}']
BODY = quote_doc("AAA", [(T1, ["5"] * 5)])


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def save(name, df):
        df.write.parquet(f"{folder}/{name}.parquet")

    store = bars(spark, [("QVXR", T1, 10.0), ("QVXR", T2, 11.0), ("AAA", T1, 5.0)])
    values = ["open", "high", "low", "close", "volume"]
    save("price_store", store.selectExpr("symbol", "date_format(ts, 'yyyy-MM-dd HH:mm:ss') AS timestamp",
                                         *[f"CAST({v} AS FLOAT) AS {v}" for v in values]))
    save("price_ledger", store.where("close = 10").selectExpr("symbol", "ts AS timestamp", *values))
    save("quote_messages", messages(spark, DOCS))
    save("quote_responses", responses(spark, [(1, "QVXR", BODY), (2, "QVXR", '{"Information": "rate limit"}'),
                                              (3, "AAA", BODY), (4, "AAA", DOCS[0])]))
    save("watchlist", spark.createDataFrame([("QVXR",), ("AAA",), ("AAA",), ("ZZZ",)], "symbol string"))
    save("quote_cache", spark.createDataFrame([("QVXR", TIME1, "{}")], "symbol string, cached_at timestamp, body string"))
    return folder


def test_one_symbol_of_the_store(spark, tables):
    assert collect_sorted(catalog.symbol_history(spark, tables), "ts", "volume") == [(TIME1, 10.0), (TIME2, 11.0)]
    assert collect_sorted(catalog.close_series(spark, tables), "ts", "close") == [(TIME1, 10.0), (TIME2, 11.0)]
    chart = catalog.serve_price_chart(spark, tables).collect()
    assert [tuple(r) for r in chart] == [("QVXR", [TIME1, TIME2], [10.0, 11.0])]


def test_chart_range_excludes_its_end(spark, tables):
    rows = catalog.chart_series_range(spark, tables, T1, T2).orderBy("symbol").collect()
    assert [tuple(r) for r in rows] == [("AAA", [TIME1], [5.0]), ("QVXR", [TIME1], [10.0])]


def test_rejects(spark, tables):
    expected = [(1, "bad_timestamp"), (2, "missing_symbol")]
    assert collect_sorted(catalog.stream_rejects(spark, tables), "offset", "reason") == expected
    summary = catalog.reject_summary(spark, tables)
    assert collect_sorted(summary, "reason", "n_rejects", "n_messages") == [("bad_timestamp", 1, 1), ("missing_symbol", 1, 1)]


def test_console_streams(spark, tables, capsys):
    assert collect_sorted(catalog.print_raw_messages(spark, tables), "offset", "text") == list(enumerate(DOCS))
    # Tasks print the messages; none passes through this process.
    assert not set(DOCS) & set(capsys.readouterr().out.splitlines())
    print_row(Row(DOCS[0], 2))
    assert capsys.readouterr().out == f"{DOCS[0]} 2\n"
    rows = collect_sorted(catalog.stream_quotes_to_console(spark, tables), "offset", "timestamp", "close")
    assert rows == [(0, T2, 12.0), (1, "junk", 1.0)]


def test_a_printed_row_is_one_write(monkeypatch):
    class Log(list):
        write = list.append

        def flush(self):
            pass

    monkeypatch.setattr("sys.stdout", log := Log())
    print_row(Row(0, None, "QVXR", float("nan"), 12.5, ""))
    assert log == ["0 None QVXR nan 12.5 \n"]


def test_both_stores_after_a_load(spark, tables):
    rows = collect_sorted(catalog.dual_store_write(spark, tables), "symbol", "ts", "latest_close", "first_close")
    assert rows == [("AAA", TIME1, 5.0, None), ("QVXR", TIME1, 10.0, 10.0), ("QVXR", TIME2, 12.0, 12.0)]


def test_screening_and_cache(spark, tables):
    summary = collect_sorted(catalog.screen_summary(spark, tables), "symbol", "status", "n")
    assert summary == [("AAA", "ok", 2), ("QVXR", "ok", 1), ("QVXR", "rate_limited", 1)]
    assert collect_sorted(catalog.write_snapshot(spark, tables), "symbol", "body") == [("AAA", BODY), ("QVXR", "{}")]


def test_named_tables_after_a_load(spark, tables):
    rows = collect_sorted(catalog.query_stores_by_name(spark, tables), "symbol", "n_latest", "n_first", "n_revised", "last_ts")
    assert rows == [("AAA", 1, 0, 0, TIME1), ("QVXR", 2, 2, 0, TIME2)]


def test_freshness(spark, tables):
    rows = catalog.quote_freshness(spark, tables).orderBy("symbol").collect()
    assert [(r.symbol, r.newest_ts, r.behind_seconds, r.cached_at, r.n_refused) for r in rows] == [
        ("AAA", TIME1, 300, None, 0), ("QVXR", TIME2, 0, TIME1, 1), ("ZZZ", None, None, None, 0)]
