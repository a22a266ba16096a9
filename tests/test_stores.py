"""Keyed stores: conflict rules, replays, batch splits, and the failure between two writes."""
import os

import pytest
from pyspark.sql import functions as F

from barwise.operators import decode, merge
from barwise.plans.stores import BarStores, run_stream_load
from barwise.schemas import MESSAGES
from barwise.sources.bar_table import BarTable
from barwise.sources.tables import read_ledger_bars, read_messages, read_store_bars
from helpers import bars, collect_sorted, messages, quote_doc

KEY_BAR = "2024-01-02 09:30:00"


def _doc(close):
    return quote_doc("AAA", [(KEY_BAR, ["10", "12", "9", close, "100"])])


def test_conflict_rules_one_batch(spark):
    msgs = messages(spark, [_doc("10"), _doc("12")])
    d = decode.decode_deliveries(msgs)
    empty = bars(spark, [("X", "2024-01-01 09:30:00", 1.0)]).where("false")
    assert merge.upsert_latest(empty, d).collect()[0]["close"] == 12.0
    assert merge.insert_if_absent(empty, d).collect()[0]["close"] == 10.0


def test_the_order_of_a_row_is_shuffled_once(spark):
    d = decode.decode_deliveries(messages(spark, [_doc("10")]))
    for bars_of in (merge.current_bars, merge.first_bars):
        plan = bars_of(d)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.partition("Aggregate")[2].splitlines()[0].count("ord_offset, ") == 1


def test_conflict_rules_two_batches_any_order(spark, workdir):
    first = decode.decode_deliveries(messages(spark, [_doc("10")], start_offset=0))
    second = decode.decode_deliveries(messages(spark, [_doc("12")], start_offset=1))
    for order, name in (((first, second), "fwd"), ((second, first), "rev")):
        latest = BarTable(spark, f"{workdir}/{name}/latest", "last")
        firsts = BarTable(spark, f"{workdir}/{name}/first", "first")
        for batch in order:
            latest.merge(merge.delivery_order_columns(batch))
            firsts.insert_absent(merge.delivery_order_columns(batch))
        assert [r["close"] for r in latest.bars().collect()] == [12.0]
        assert [r["close"] for r in firsts.bars().collect()] == [10.0]


def test_store_rows_are_older_than_deliveries(spark, workdir):
    store = bars(spark, [("AAA", KEY_BAR, 7.0), ("AAA", "2024-01-02 09:35:00", 8.0)])
    d = merge.delivery_order_columns(decode.decode_deliveries(messages(spark, [_doc("10")])))
    latest = BarTable(spark, f"{workdir}/latest", "last")
    latest.seed(store)
    latest.merge(d)
    latest.merge(d)
    assert collect_sorted(latest.bars(), "ts", "close")[0][1] == 10.0
    assert latest.bars().count() == 2
    firsts = BarTable(spark, f"{workdir}/first", "first")
    firsts.seed(store)
    firsts.insert_absent(d)
    assert collect_sorted(firsts.bars(), "ts", "close")[0][1] == 7.0


def test_full_load_equals_operator(spark, sf001, workdir):
    d = decode.decode_deliveries(read_messages(spark, sf001))
    store, ledger = read_store_bars(spark, sf001), read_ledger_bars(spark, sf001)
    stores = BarStores(spark, workdir)
    stores.seed(store, ledger)
    stores.load_batch(read_messages(spark, sf001), 0)
    stores.load_batch(read_messages(spark, sf001), 1)
    exp_latest = merge.upsert_latest(store, d)
    exp_first = merge.insert_if_absent(ledger, d)
    assert stores.latest.bars().exceptAll(exp_latest).count() == 0
    assert exp_latest.exceptAll(stores.latest.bars()).count() == 0
    assert stores.first.bars().exceptAll(exp_first).count() == 0
    assert exp_first.exceptAll(stores.first.bars()).count() == 0


def _split_topic(spark, sf001, folder, parts=3):
    m = read_messages(spark, sf001)
    os.makedirs(folder, exist_ok=True)
    ordered = m.withColumn("_b", F.ntile(parts).over(
        __import__("pyspark.sql").sql.Window.orderBy("offset")))
    for i in range(1, parts + 1):
        ordered.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(1, parts + 1)]


def test_stream_load_with_restart_and_failure(spark, sf001, workdir):
    parts = _split_topic(spark, sf001, f"{workdir}/parts")
    topic = f"{workdir}/topic"
    os.makedirs(topic)
    stores = BarStores(spark, f"{workdir}/stores")
    stores.seed(read_store_bars(spark, sf001), read_ledger_bars(spark, sf001))
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("failure between the two store writes (made up for the test)")

    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(topic, f"m{i}-{f}"))
        run_stream_load(spark, stores, topic, f"{workdir}/ckpt", max_files=1,
                        fail_between=fail_once)
    assert failed == [1]
    d = decode.decode_deliveries(read_messages(spark, sf001))
    exp_latest = merge.upsert_latest(read_store_bars(spark, sf001), d)
    exp_first = merge.insert_if_absent(read_ledger_bars(spark, sf001), d)
    assert stores.latest.bars().exceptAll(exp_latest).count() == 0
    assert exp_latest.exceptAll(stores.latest.bars()).count() == 0
    assert stores.first.bars().exceptAll(exp_first).count() == 0
    assert exp_first.exceptAll(stores.first.bars()).count() == 0
    rejects = stores.read_rejects()
    exp_rejects = decode.reject_bad_bars(read_messages(spark, sf001))
    assert rejects.exceptAll(exp_rejects).count() == 0
    assert exp_rejects.exceptAll(rejects).count() == 0


def test_rows_are_resolved_once(spark, workdir, monkeypatch):
    """A seed meets no rows in a new table, and a batch is resolved together with the table's rows."""
    from barwise.sources import bar_table
    policies = []

    def counted(rows, policy):
        policies.append(policy)
        return merge.resolve(rows, policy)

    monkeypatch.setattr(bar_table, "resolve", counted)
    stores = BarStores(spark, workdir)
    stores.seed(bars(spark, [("AAA", KEY_BAR, 7.0), ("BBB", KEY_BAR, 8.0)]))
    assert policies == ["last"]
    bad = quote_doc("AAA", [("junk", ["1"] * 5), ("2024-01-02 09:35:00", ["x"] * 5)])
    stores.load_batch(messages(spark, [_doc("10"), bad, _doc("12")]), 0, stores=("latest",))
    assert policies == ["last", "last"]
    assert collect_sorted(stores.latest.bars(), "symbol", "close") == [("AAA", 12.0), ("BBB", 8.0)]
    assert collect_sorted(stores.read_rejects(), "ts_text", "reason") == [
        ("2024-01-02 09:35:00", "bad_number"), ("junk", "bad_timestamp")]
    stores.load_batch(messages(spark, [bad]), 1)
    assert stores.latest.bars().count() == 2 and stores.first.bars().isEmpty()


def test_messages_schema_matches_table(spark, sf001):
    assert read_messages(spark, sf001).schema.simpleString() == MESSAGES.simpleString()


def test_divergence_rounds_ledger_to_float(spark):
    store = bars(spark, [("A", KEY_BAR, float.fromhex("0x1.99999ap-4"))])
    ledger = bars(spark, [("A", KEY_BAR, 0.1)])
    assert merge.store_divergence(store, ledger).count() == 0
    ledger2 = bars(spark, [("A", KEY_BAR, 0.2), ("A", "2024-01-02 09:35:00", 1.0)])
    got = dict(collect_sorted(merge.store_divergence(store, ledger2), "ts", "status"))
    assert sorted(got.values()) == ["differ", "ledger_only"]


def test_insert_absent_into_a_plain_table(spark, sf001, workdir):
    from barwise.plans.stores import insert_absent_into
    from barwise.sources.tables import read_table
    d = decode.decode_deliveries(read_messages(spark, sf001))
    insert_absent_into(spark, d, workdir, "ledger")
    insert_absent_into(spark, d, workdir, "ledger")
    got = read_table(spark, workdir, "ledger")
    assert got.count() == merge.first_bars(d).count()
    assert got.exceptAll(merge.first_bars(d)).count() == 0


def _stop_at_second_date(monkeypatch):
    """Let a merge point the first of its dates to the new rows and then stop."""
    point, pointed = BarTable._point, []

    def once(table, date, *rest):
        if pointed:
            raise RuntimeError("stopped (made up for the test)")
        pointed.append(date)
        point(table, date, *rest)

    monkeypatch.setattr(BarTable, "_point", once)


def test_interrupted_seed_is_done_again(spark, workdir, monkeypatch):
    store = bars(spark, [("AAA", KEY_BAR, 7.0), ("BBB", "2024-01-03 09:35:00", 8.0)])
    with monkeypatch.context() as patched:
        _stop_at_second_date(patched)
        with pytest.raises(RuntimeError):
            BarStores(spark, workdir).seed(store)
    assert BarStores(spark, workdir).latest.bars().count() == 1
    for _ in range(2):
        stores = BarStores(spark, workdir)
        stores.seed(store, store)
        assert collect_sorted(stores.latest.bars(), "symbol", "close") == [("AAA", 7.0), ("BBB", 8.0)]
        assert collect_sorted(stores.first.bars(), "symbol", "close") == [("AAA", 7.0), ("BBB", 8.0)]
    assert spark.table(f"{stores.namespace}.bars_latest").count() == 2
    assert spark.table(f"{stores.namespace}.bars_first").count() == 2


def test_report_after_an_interrupted_seed(spark, workdir, monkeypatch):
    from barwise.plans.analysis import refresh_report
    store = bars(spark, [("AAA", f"2024-01-0{day} 09:30:00", 7.0 + day) for day in (2, 3, 4)])
    none = messages(spark, [_doc("10")]).where("false")
    with monkeypatch.context() as patched:
        _stop_at_second_date(patched)
        with pytest.raises(RuntimeError):
            refresh_report(spark, none, store, f"{workdir}/bars", workdir)
    assert refresh_report(spark, none, store, f"{workdir}/bars", workdir).first()["n_bars"] == 3


def test_a_stopped_merge_leaves_old_or_new_dates(spark, workdir, monkeypatch):
    table = BarTable(spark, f"{workdir}/t", "last")
    days = ["2024-01-02 09:30:00", "2024-01-03 09:30:00"]
    table.seed(bars(spark, [(symbol, day, 7.0) for symbol in ("AAA", "BBB") for day in days]))
    update = merge.delivery_order_columns(decode.decode_deliveries(messages(
        spark, [quote_doc("AAA", [(day, ["10", "12", "9", "10", "100"]) for day in days])])))

    def closes():
        return sorted((str(r["ts"]), r["symbol"], r["close"]) for r in BarTable(spark, f"{workdir}/t", "last").bars().collect())

    with monkeypatch.context() as patched:
        _stop_at_second_date(patched)
        with pytest.raises(RuntimeError):
            table.merge(update)
    assert closes() == [(days[0], "AAA", 10.0), (days[0], "BBB", 7.0), (days[1], "AAA", 7.0), (days[1], "BBB", 7.0)]
    table.merge(update)
    assert closes() == [(day, symbol, close) for day in days for symbol, close in (("AAA", 10.0), ("BBB", 7.0))]


def test_a_merge_writes_touched_dates_once_and_reading_writes_nothing(spark, workdir):
    def files():
        return {os.path.join(top, f) for top, _, names in os.walk(workdir) for f in names if f.endswith(".parquet")}

    table = BarTable(spark, f"{workdir}/t", "last")
    table.seed(bars(spark, [("AAA", KEY_BAR, 7.0), ("AAA", "2024-01-03 09:30:00", 8.0)]))
    before = files()
    assert table.bars().count() == 2 and files() == before
    table.merge(merge.delivery_order_columns(decode.decode_deliveries(messages(spark, [_doc("10")]))))
    assert len(files() - before) == 1 and before < files()
    assert len(table.read().inputFiles()) == 2


def test_replaced_dates_do_not_pile_up(spark, workdir):
    table = BarTable(spark, f"{workdir}/t", "last")
    for k in range(5):
        table.merge(merge.delivery_order_columns(decode.decode_deliveries(messages(spark, [_doc(str(10 + k))], start_offset=k))))
        assert table.bars().first()["close"] == 10 + k
    assert sum(f.endswith(".parquet") for _, _, names in os.walk(workdir) for f in names) == 2
