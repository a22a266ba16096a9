"""The job catalog: every job of the package as a function of (spark, tables).

``tables`` is a folder holding the landed tables as ``<name>.parquet``
(watchlist, quote_cache, quote_responses, quote_messages, price_store,
price_ledger).  Each function reads what it needs, runs the job and
returns its result as a DataFrame.  Jobs that write tables write under a
fresh folder of the cluster's shared checkpoint folder
(``barwise.session.shared_dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import daily as day
from barwise.operators import decode as dec
from barwise.operators import history as his
from barwise.operators import ingest as ing
from barwise.operators import merge as mrg
from barwise.operators import monitoring as mon
from barwise.operators import portfolio as prt
from barwise.operators import series as ser
from barwise.operators import trend as trd
from barwise.operators.report import symbol_report as _symbol_report
from barwise.plans import analysis as ana
from barwise.plans import ingest as ingest_jobs
from barwise.plans.stores import BarStores, bars_by_name, load_quotes_to_stores as _load, run_stream_load
from barwise.session import materialize, shared_dir
from barwise.sources import tables as tab
from barwise.sources.bar_table import BarTable
from barwise.sources.topic import append_to_cache, copy_table, response_stream, topic_stream
from barwise.streaming import jobs as stream

# Defaults of the parameterised jobs: the symbol of a history or chart
# request and the time range of a ranged chart.
DEFAULT_SYMBOL = ser.DEFAULT_SYMBOL
DEFAULT_RANGE = ser.DEFAULT_RANGE


def _store(spark, tables):
    return tab.read_store_bars(spark, tables)


def _messages(spark, tables):
    """The topic, dealt over the cores where it is small."""
    return tab.spread(tab.read_messages(spark, tables), _messages_path(tables))


def _responses(spark, tables):
    return tab.spread(tab.read_responses(spark, tables), tab.table_path(tables, "quote_responses"))


def _deliveries(spark, tables):
    return dec.decode_deliveries(_messages(spark, tables))


def _latest_bars(spark, tables):
    """The last-write store after all deliveries."""
    return mrg.upsert_latest(_store(spark, tables), _deliveries(spark, tables))


def _written(rows, folder):
    """The rows written as a table of their own and read back."""
    rows.write.parquet(f"{folder}/bars")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/bars")


def _messages_path(tables):
    return tab.table_path(tables, "quote_messages")


# ---- store scans and per-symbol analytics ------------------------------------------------

def read_price_store(spark: SparkSession, tables: str) -> DataFrame:
    """The last-write store as typed bars (valid times, DOUBLE values, NaN as null)."""
    return _store(spark, tables)


def read_price_ledger(spark: SparkSession, tables: str) -> DataFrame:
    """The first-write store as typed bars, NaN as null."""
    return tab.read_ledger_bars(spark, tables)


def bar_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Per-bar return of the carried-forward close for every symbol."""
    return ser.bar_returns(_store(spark, tables))


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Five-bar moving average of close for every symbol."""
    return ser.moving_average(_store(spark, tables))


def latest_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The five latest bars of every symbol with their moving average."""
    return ser.latest_bars(_store(spark, tables))


def mean_return(spark: SparkSession, tables: str) -> DataFrame:
    """Mean per-bar return of every symbol."""
    return ser.mean_return(ser.bar_returns(_store(spark, tables)))


def describe_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics with exact quartiles per symbol and field."""
    return ser.describe_bars(_store(spark, tables))


def approx_describe_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics with sketched quartiles per symbol and field."""
    return ser.approx_describe_bars(_store(spark, tables))


def approx_median_return(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median per-bar return of every symbol."""
    return ser.approx_median_return(ser.bar_returns(_store(spark, tables)))


def describe_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Summary statistics of the per-bar returns of every symbol."""
    return ser.describe_returns(ser.bar_returns(_store(spark, tables)))


def session_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Missing regular-session bars per symbol and trading date of the store."""
    return ser.session_gaps(_store(spark, tables))


def chart_series(spark: SparkSession, tables: str) -> DataFrame:
    """Chart-ready close series of every symbol."""
    return ser.chart_series(_store(spark, tables))


def chart_series_range(spark: SparkSession, tables: str, start: str = DEFAULT_RANGE[0],
                       end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Chart-ready close series of every symbol for start <= ts < end."""
    bars = tab.read_store_bars(spark, tables, start, end)
    return ser.chart_series(bars, start, end)


def symbol_history(spark: SparkSession, tables: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """All stored bars of one symbol."""
    return ser.symbol_history(_store(spark, tables), symbol)


def close_series(spark: SparkSession, tables: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """Bar times and closes of one symbol."""
    return ser.close_series(_store(spark, tables), symbol)


def serve_price_chart(spark: SparkSession, tables: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """The close-price trace of one symbol as the chart page draws it."""
    return ser.price_chart(_store(spark, tables), symbol)


def symbol_report(spark: SparkSession, tables: str) -> DataFrame:
    """One summary line per symbol of the store."""
    return _symbol_report(_store(spark, tables))


def holdout_split(spark: SparkSession, tables: str) -> DataFrame:
    """Seeded holdout split of every symbol's store bars."""
    return trd.holdout_split(_store(spark, tables))


def trend_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Per-symbol trend line on the training bars of the store, written as the model table."""
    models = f"{shared_dir(spark, 'trend_fit')}/models"
    trd.trend_fit(trd.holdout_split(_store(spark, tables))).write.parquet(models)
    return spark.read.parquet(models)


def trend_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out store bars scored with their symbol's trend."""
    split = trd.holdout_split(_store(spark, tables))
    return trd.trend_predict(split, trd.trend_fit(split))


def prediction_series(spark: SparkSession, tables: str) -> DataFrame:
    """Actual versus predicted close per symbol, packed by time."""
    split = trd.holdout_split(_store(spark, tables))
    return trd.prediction_series(trd.trend_predict(split, trd.trend_fit(split)))


def trend_fit_current(spark: SparkSession, tables: str) -> DataFrame:
    """Per-symbol trend fitted on the bar table built from the topic.

    The bar table is materialised once, as the split reads it twice.
    """
    bars = materialize(mrg.current_bars(_deliveries(spark, tables)))
    return trd.trend_fit(trd.holdout_split(bars))


def store_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """Bars on which the two stores disagree."""
    return mrg.store_divergence(_store(spark, tables), tab.read_ledger_bars(spark, tables))


def encode_bars_roundtrip(spark: SparkSession, tables: str) -> DataFrame:
    """Store bars encoded as documents and decoded again."""
    return dec.encode_bars_roundtrip(_store(spark, tables))


def analyze_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The analysis job: statistics, returns, moving averages and the latest bars."""
    return ana.analyze_prices(spark, _store(spark, tables), shared_dir(spark, "analyze_prices"))


def predict_prices(spark: SparkSession, tables: str) -> DataFrame:
    """The trend job: split, models, predictions and chart data."""
    return ana.predict_prices(spark, _store(spark, tables), shared_dir(spark, "predict_prices"))


# ---- topic decoding ----------------------------------------------------------------------

def parse_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Status, symbol and entry count of every topic message."""
    return dec.parse_messages(_messages(spark, tables))


def print_raw_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The debug consumer: every message as text, printed per micro-batch."""
    work = shared_dir(spark, "print_raw_messages")
    src = topic_stream(spark, _messages_path(tables))
    return stream.run_print_raw_messages(spark, src, f"{work}/out", f"{work}/_checkpoint")


def decode_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient flatten of every message into typed bar rows."""
    return dec.decode_bars(_messages(spark, tables))


def decode_bars_float32(spark: SparkSession, tables: str) -> DataFrame:
    """Lenient flatten with 32-bit values and text bar times."""
    return dec.decode_bars_float32(_messages(spark, tables))


def decode_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Strict flatten: the valid bars of every valid message."""
    return _deliveries(spark, tables)


def reject_bad_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine: refused messages and bars with their reason, written to their table."""
    work = shared_dir(spark, "reject_bad_bars")
    dec.reject_bad_bars(_messages(spark, tables)).write.parquet(f"{work}/rejects")
    return spark.read.parquet(f"{work}/rejects")


def strict_decode_or_fail(spark: SparkSession, tables: str) -> DataFrame:
    """Fail mode of the strict flatten: raises when any row would be refused."""
    return dec.strict_decode_or_fail(_messages(spark, tables))


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine counts per reason."""
    return dec.reject_summary(dec.reject_bad_bars(_messages(spark, tables)))


def duplicate_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Republished documents per symbol."""
    return dec.duplicate_messages(_messages(spark, tables))


def renest_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Each delivered bar as a one-bar document with numeric leaves."""
    return dec.renest_bars(_deliveries(spark, tables))


def current_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The bar table built from the topic alone, latest delivery per key."""
    return mrg.current_bars(_deliveries(spark, tables))


def revision_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Bars delivered with different values over time."""
    return mrg.revision_audit(_deliveries(spark, tables))


def late_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Messages older than what their symbol already delivered."""
    return mrg.late_bars(_deliveries(spark, tables))


def approx_distinct_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct bar times per symbol, with the exact delivery count."""
    d = _deliveries(spark, tables)
    return d.groupBy("symbol").agg(
        F.approx_count_distinct("ts", 0.01).cast("bigint").alias("n_bars_est"),
        F.count("*").alias("n_deliveries"))


# ---- keyed stores ------------------------------------------------------------------------

def create_bar_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Create both keyed bar tables, load the earlier history of each and count its bars.

    Creating and loading them again changes nothing.
    """
    root = shared_dir(spark, "bar_tables")
    for _ in range(2):
        stores = BarStores(spark, root)
        stores.seed(_store(spark, tables), tab.read_ledger_bars(spark, tables))
    return stores.combined().groupBy(F.concat(F.lit("bars_"), "store").alias("table")).agg(F.count("*").alias("n_bars"))


def upsert_latest(spark: SparkSession, tables: str) -> DataFrame:
    """All deliveries merged into the last-write store; read back from the table."""
    table = BarTable(spark, f"{shared_dir(spark, 'upsert_latest')}/bars_latest", "last")
    table.seed(_store(spark, tables))
    table.merge(mrg.delivery_order_columns(_deliveries(spark, tables)))
    return table.bars()


def insert_if_absent(spark: SparkSession, tables: str) -> DataFrame:
    """Absent keys of the deliveries appended to the first-write store; read back."""
    table = BarTable(spark, f"{shared_dir(spark, 'insert_if_absent')}/bars_first", "first")
    table.seed(tab.read_ledger_bars(spark, tables))
    table.insert_absent(mrg.delivery_order_columns(_deliveries(spark, tables)))
    return table.bars()


def load_quotes_to_stores(spark: SparkSession, tables: str) -> DataFrame:
    """The loader: strict decode of the topic into both stores, as a checkpointed stream."""
    return _load(spark, _messages_path(tables), _store(spark, tables),
                 tab.read_ledger_bars(spark, tables), shared_dir(spark, "stores"))


def dual_store_write(spark: SparkSession, tables: str) -> DataFrame:
    """Both stores written in one pass per batch; what each store holds per key."""
    stores = BarStores(spark, shared_dir(spark, "dual_store"))
    stores.seed(_store(spark, tables), tab.read_ledger_bars(spark, tables))
    run_stream_load(spark, stores, _messages_path(tables), f"{stores.root}/_checkpoints/loader")
    return mrg.store_report(stores.latest.bars(), stores.first.bars())


def stream_to_stores(spark: SparkSession, tables: str) -> DataFrame:
    """Replay-tolerant streaming load of both stores; returns both stores."""
    return _load(spark, _messages_path(tables), _store(spark, tables),
                 tab.read_ledger_bars(spark, tables), shared_dir(spark, "stream_stores"))


def refresh_report(spark: SparkSession, tables: str) -> DataFrame:
    """Load every message into the last-write store and recompute the report."""
    work = shared_dir(spark, "refresh_report")
    return ana.refresh_report(spark, _messages(spark, tables), _store(spark, tables),
                              f"{work}/bars_latest", work)


def report_refresh_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """The report refresh replayed day by day over the topic."""
    return ana.report_refresh_cycles(spark, _messages(spark, tables), _store(spark, tables),
                                     shared_dir(spark, "report_cycles"))


def query_stores_by_name(spark: SparkSession, tables: str) -> DataFrame:
    """Load both stores, then count the bars of every symbol in the named tables."""
    stores = BarStores(spark, shared_dir(spark, "named_stores"))
    stores.seed(_store(spark, tables), tab.read_ledger_bars(spark, tables))
    run_stream_load(spark, stores, _messages_path(tables), f"{stores.root}/_checkpoints/loader")
    return bars_by_name(spark, stores.namespace)


# ---- days and monitoring -----------------------------------------------------------------

def daily_returns(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bars of every symbol with their return on the day before."""
    return day.daily_returns(_latest_bars(spark, tables))


def backtest_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast errors of every symbol's trend, day by day."""
    return day.backtest_trend(materialize(_latest_bars(spark, tables)))


def suspect_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars that can't be real, set aside in their own table; all others go to a clean table."""
    return ana.split_suspect_bars(_latest_bars(spark, tables), shared_dir(spark, "suspect_bars"))


def quote_freshness(spark: SparkSession, tables: str) -> DataFrame:
    """How far each requested symbol lags behind the market, and why."""
    keys = _store(spark, tables).select("symbol", "ts").unionByName(_deliveries(spark, tables).select("symbol", "ts"))
    return mon.quote_freshness(tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables),
                               ing.screen_responses(_responses(spark, tables)), keys)


def return_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Which stocks move together: the correlation of every pair's daily returns."""
    return prt.return_correlation(materialize(day.daily_returns(_latest_bars(spark, tables))))


def backtest_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Whether trading on the five-bar moving average would have paid, per symbol."""
    return prt.backtest_moving_average(materialize(_latest_bars(spark, tables)))


def bar_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Every version of a bar with the time in which it was known, written to a table."""
    return _written(his.bar_versions(_deliveries(spark, tables)), shared_dir(spark, "bar_versions"))


def rebuild_history(spark: SparkSession, tables: str) -> DataFrame:
    """One bar history per ticker from the topic, the cache, all responses and both stores."""
    bodies = [t.select(F.encode("body", "UTF-8").alias("value"))
              for t in (_responses(spark, tables), tab.read_snapshot(spark, tables))]
    documents = _messages(spark, tables).select("value").unionByName(bodies[0]).unionByName(bodies[1])
    stored = _store(spark, tables).unionByName(tab.read_ledger_bars(spark, tables))
    return _written(his.rebuild_history(documents, stored), shared_dir(spark, "rebuilt_history"))


def stream_price_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Alerts for stocks that move 5 % or more in a day, kept up to date from the topic stream."""
    work = shared_dir(spark, "stream_price_alerts")
    return stream.run_stream_price_alerts(spark, topic_stream(spark, _messages_path(tables)), f"{work}/state",
                                          f"{work}/_checkpoint")


def stream_late_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The late-message audit as a stream over the topic."""
    work = shared_dir(spark, "stream_late_bars")
    return stream.run_stream_late_bars(spark, topic_stream(spark, _messages_path(tables)), f"{work}/state",
                                       f"{work}/late", f"{work}/_checkpoint")


# ---- ingestion ---------------------------------------------------------------------------

def screen_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Status of every landed response."""
    return ing.screen_responses(_responses(spark, tables))


def screen_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Responses per requested symbol and status."""
    return ing.screen_summary(ing.screen_responses(_responses(spark, tables)))


def accepted_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Landed responses that pass the screens, body as landed."""
    return ing.accepted_responses(_responses(spark, tables))


def decode_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Valid bars straight from the ok landed responses."""
    return ing.decode_responses(_responses(spark, tables))


def read_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The response cache, one row per symbol (empty if absent)."""
    return tab.read_snapshot(spark, tables)


def snapshot_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Requested symbols the cache answers."""
    return ing.snapshot_hits(tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables))


def snapshot_misses(spark: SparkSession, tables: str) -> DataFrame:
    """Requested symbols the cache lacks."""
    return ing.snapshot_misses(tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables))


def resolve_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """Where each requested symbol's document comes from this cycle."""
    rows = ing.ingest_quotes(tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables),
                             _responses(spark, tables))
    return rows.select("symbol", "origin", "response_id")


def _cycle(spark, tables, name):
    work = shared_dir(spark, name)
    cache_path = copy_table(tab.read_snapshot(spark, tables), f"{work}/cache")
    return ingest_jobs.IngestCycle(spark, cache_path, f"{work}/topic", f"{work}/cycle"), cache_path


def ingest_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """One ingestion cycle: cache update and publishing; returns the resolved rows."""
    cycle, _ = _cycle(spark, tables, "ingest_quotes")
    return cycle.run(tab.read_watchlist(spark, tables), _responses(spark, tables))


def write_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The cache after adding each miss's first accepted response.

    The entries are appended twice; the second write adds nothing.
    """
    work = shared_dir(spark, "write_snapshot")
    cache_path = copy_table(tab.read_snapshot(spark, tables), f"{work}/cache")
    fresh = ing.fresh_cache_rows(tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables),
                                 _responses(spark, tables))
    append_to_cache(spark, fresh, cache_path)
    append_to_cache(spark, fresh, cache_path)
    return tab.read_snapshot_at(spark, cache_path)


def publish_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The cycle's documents published to the topic, read back per symbol."""
    cycle, _ = _cycle(spark, tables, "publish_documents")
    cycle.run(tab.read_watchlist(spark, tables), _responses(spark, tables), reencode=True)
    return cycle.published_summary()


def ingest_cycles(spark: SparkSession, tables: str) -> DataFrame:
    """The hourly ingestion loop replayed, one message published per row."""
    work = shared_dir(spark, "ingest_cycles")
    return ingest_jobs.ingest_cycles_job(
        spark, tab.read_watchlist(spark, tables), tab.read_snapshot(spark, tables),
        _responses(spark, tables), f"{work}/topic")


def ingest_to_report(spark: SparkSession, tables: str) -> DataFrame:
    """One ingestion cycle through strict decode and merge to the per-symbol report."""
    work = shared_dir(spark, "ingest_to_report")
    cache_path = copy_table(tab.read_snapshot(spark, tables), f"{work}/cache")
    return ingest_jobs.ingest_to_report(
        spark, tab.read_watchlist(spark, tables), cache_path, _responses(spark, tables),
        _store(spark, tables), work)


# ---- streaming ---------------------------------------------------------------------------

def stream_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Stateless append stream of typed bars from the topic."""
    work = shared_dir(spark, "stream_bars")
    return stream.run_stream_bars(spark, topic_stream(spark, _messages_path(tables)),
                                  f"{work}/out", f"{work}/_checkpoint")


def stream_quotes_to_console(spark: SparkSession, tables: str) -> DataFrame:
    """The console stream job with the 32-bit lenient flatten."""
    work = shared_dir(spark, "stream_console")
    return stream.run_quotes_to_console(spark, topic_stream(spark, _messages_path(tables)),
                                        f"{work}/out", f"{work}/_checkpoint")


def stream_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Streaming quarantine of refused messages and bars."""
    work = shared_dir(spark, "stream_rejects")
    return stream.run_stream_rejects(spark, topic_stream(spark, _messages_path(tables)),
                                     f"{work}/out", f"{work}/_checkpoint")


def stream_screen_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Responses screened as their files land."""
    work = shared_dir(spark, "stream_screen")
    src = response_stream(spark, tab.table_path(tables, "quote_responses"))
    return stream.run_stream_screen(spark, src, f"{work}/out", f"{work}/_checkpoint")


def stream_current_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Latest values of every bar kept up to date from the topic stream."""
    work = shared_dir(spark, "stream_current")
    return stream.run_stream_keyed(spark, topic_stream(spark, _messages_path(tables)),
                                   f"{work}/bars", "last", f"{work}/_checkpoint")


def stream_first_bars(spark: SparkSession, tables: str) -> DataFrame:
    """First delivered values of every bar kept from the topic stream."""
    work = shared_dir(spark, "stream_first")
    return stream.run_stream_keyed(spark, topic_stream(spark, _messages_path(tables)),
                                   f"{work}/bars", "first", f"{work}/_checkpoint")


def micro_batch_renest(spark: SparkSession, tables: str) -> DataFrame:
    """Per-batch callback building one-bar documents, retried on failure."""
    work = shared_dir(spark, "micro_batch_renest")
    return stream.run_micro_batch_renest(spark, topic_stream(spark, _messages_path(tables)),
                                         f"{work}/out", f"{work}/_checkpoint")


def stream_ingest_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Continuous ingestion as responses land; each symbol published once."""
    work = shared_dir(spark, "stream_ingest")
    cache_path = copy_table(tab.read_snapshot(spark, tables), f"{work}/cache")
    src = response_stream(spark, tab.table_path(tables, "quote_responses"))
    return stream.run_stream_ingest(spark, src, tab.read_watchlist(spark, tables), cache_path,
                                    f"{work}/published", f"{work}/topic", f"{work}/_checkpoint")
