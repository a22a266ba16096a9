"""Jobs with writes: reruns change nothing, caches gain no second entry, absent caches read empty."""
from barwise.plans import analysis
from barwise.plans.ingest import IngestCycle
from barwise.sources import tables as tab


def _norm(v):
    # Sums of doubles are combined in shuffle order, so reruns agree to
    # rounding, not to the last bit.
    return float(f"{v:.12g}") if isinstance(v, float) else v


def _rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def test_absent_cache_reads_empty(spark, workdir):
    df = tab.read_snapshot_at(spark, f"{workdir}/no-cache-here")
    assert df.columns == ["symbol", "cached_at", "body"] and df.count() == 0


def test_refresh_report_rerun(spark, sf001, workdir):
    msgs, store = tab.read_messages(spark, sf001), tab.read_store_bars(spark, sf001)
    first = _rows(analysis.refresh_report(spark, msgs, store, f"{workdir}/bars", f"{workdir}/a"))
    second = _rows(analysis.refresh_report(spark, msgs, store, f"{workdir}/bars", f"{workdir}/b"))
    assert first == second and len(first) > 0


def test_analysis_rerun_overwrites(spark, sf001, workdir):
    store = tab.read_store_bars(spark, sf001)
    a = _rows(analysis.analyze_prices(spark, store, workdir))
    b = _rows(analysis.analyze_prices(spark, store, workdir))
    assert a == b
    assert spark.read.parquet(f"{workdir}/describe").count() == 5 * store.select("symbol").distinct().count()
