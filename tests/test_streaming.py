"""Streaming jobs: stream equals batch over several micro-batches, restarts, retries."""
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.operators import decode, merge
from barwise.sources.dated_table import name_for
from barwise.sources.tables import read_messages, read_responses, read_snapshot, read_watchlist
from barwise.sources.topic import  topic_stream
from barwise.streaming import jobs
from helpers import messages, quote_doc


def _split(df, order_col, folder, parts):
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        p = f"{folder}/part{i}"
        ordered.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(folder, f"f{i}-{f}"))


def _same(a, b):
    cols = a.columns
    rows = [sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)
            for df in (a, b)]
    return rows[0] == rows[1]


def test_stream_bars_restart_equals_batch(spark, sf001, workdir):
    parts = _split(read_messages(spark, sf001), "offset", f"{workdir}/parts", 3)
    topic = f"{workdir}/topic"
    _land(parts[:1], topic)
    jobs.run_stream_bars(spark, topic_stream(spark, topic, max_files=1), f"{workdir}/out",
                         f"{workdir}/ckpt")
    _land(parts[1:], topic + "_more")
    for f in os.listdir(topic + "_more"):
        os.link(os.path.join(topic + "_more", f), os.path.join(topic, f))
    out = jobs.run_stream_bars(spark, topic_stream(spark, topic, max_files=1), f"{workdir}/out",
                               f"{workdir}/ckpt")
    assert _same(out, decode.decode_bars(read_messages(spark, sf001)))


def test_stream_current_and_first_bars_out_of_order(spark, sf001, workdir):
    # Later offsets land first: batch order differs from delivery order.
    parts = _split(read_messages(spark, sf001), F.col("offset").desc(), f"{workdir}/parts", 3)
    topic = f"{workdir}/topic"
    _land(parts, topic)
    cur = jobs.run_stream_keyed(spark, topic_stream(spark, topic, max_files=1),
                                f"{workdir}/cur", "last", f"{workdir}/ck1")
    first = jobs.run_stream_keyed(spark, topic_stream(spark, topic, max_files=1),
                                  f"{workdir}/first", "first", f"{workdir}/ck2")
    d = decode.decode_deliveries(read_messages(spark, sf001))
    assert _same(cur, merge.current_bars(d))
    assert _same(first, merge.first_bars(d))


def test_late_messages_that_land_out_of_order(spark, sf001, workdir):
    messages = read_messages(spark, sf001)
    topic = f"{workdir}/topic"
    _land(_split(messages, F.xxhash64("offset"), f"{workdir}/parts", 3), topic)
    out = jobs.run_stream_late_bars(spark, topic_stream(spark, topic, max_files=1), f"{workdir}/state",
                                    f"{workdir}/late", f"{workdir}/ckpt")
    assert _same(out, merge.late_bars(decode.decode_deliveries(messages)))
    # Three batches brought messages of most days, each of which has one folder.
    state = spark.table(f"default.{name_for(f'{workdir}/state/messages', 'dated')}")
    assert len({os.path.dirname(f) for f in state.inputFiles()}) == state.select("day").distinct().count() > 1


def test_price_alerts_in_any_order_of_batches(spark, sf001, workdir):
    messages = read_messages(spark, sf001)
    results = []
    for name, parts in (("whole", 1), ("split", 3)):
        _land(_split(messages, F.xxhash64("offset"), f"{workdir}/{name}", parts), f"{workdir}/{name}-topic")
        results.append(jobs.run_stream_price_alerts(
            spark, topic_stream(spark, f"{workdir}/{name}-topic", max_files=1), f"{workdir}/{name}-state", f"{workdir}/{name}-ckpt"))
    assert _same(*results) and results[0].count() > 0


def test_every_row_is_printed_by_its_task(spark, sf001, workdir):
    topic = f"{workdir}/topic"
    _land(_split(read_messages(spark, sf001), "offset", f"{workdir}/parts", 2), topic)

    def show(row):
        with open(f"{workdir}/printed-{os.getpid()}", "a") as log:
            log.write(repr(row[0]) + "\n")

    def printed():
        return sorted(x for f in os.listdir(workdir) if f.startswith("printed-") for x in open(f"{workdir}/{f}"))

    out = jobs.run_print_raw_messages(spark, topic_stream(spark, topic, max_files=1), f"{workdir}/out",
                                      f"{workdir}/ckpt", show)
    assert printed() == sorted(repr(r["text"]) + "\n" for r in out.collect())
    assert out.count() == read_messages(spark, sf001).count()


def test_console_rows_are_parsed_once(spark, workdir):
    def note(kind, text):
        with open(f"{workdir}/{kind}-{os.getpid()}", "a") as log:
            log.write(text + "\n")

    def noted(kind):
        return sorted(x for f in os.listdir(workdir) if f.startswith(f"{kind}-") for x in open(f"{workdir}/{f}"))

    def parsed(value):
        note("parsed", "a message")
        return value

    def show(row):
        note("printed", repr(tuple(row)))

    doc = quote_doc("AAA", [("2025-03-04 09:30:00", ["1.1", "NaN", "x", "12345678", "5"]), ("junk", ["1"] * 5)])
    for part in range(2):  # stops after the first messages and goes on from its checkpoint
        messages(spark, [doc, "", doc], start_offset=3 * part).write.mode("append").parquet(f"{workdir}/topic")
        stream = topic_stream(spark, f"{workdir}/topic", max_files=1)
        out = jobs.run_quotes_to_console(spark, stream.withColumn("value", F.udf(parsed, "binary")("value")),
                                         f"{workdir}/out", f"{workdir}/ckpt", show)
    assert len(noted("parsed")) == 6
    assert len(noted("printed")) == 8
    assert noted("printed") == sorted(repr(tuple(r)) + "\n" for r in out.collect())


def test_micro_batch_retry(spark, sf001, workdir):
    parts = _split(read_messages(spark, sf001), "offset", f"{workdir}/parts", 2)
    topic = f"{workdir}/topic"
    _land(parts, topic)
    out = jobs.run_micro_batch_renest(spark, topic_stream(spark, topic, max_files=1),
                                      f"{workdir}/out", f"{workdir}/ckpt", fail_once_at=1)
    exp = decode.renest_bars(decode.decode_deliveries(read_messages(spark, sf001)))
    assert _same(out, exp)


def test_renest_round_trip(spark, sf001):
    d = decode.decode_deliveries(read_messages(spark, sf001))
    docs = decode.renest_bars(d).select(
        "partition", "offset", F.lit(0).alias("pos"), F.encode("doc", "UTF-8").alias("value"))
    back = decode.decode_bars(docs.select(F.lit(0).alias("partition"),
                                          F.monotonically_increasing_id().alias("offset"),
                                          "value"))
    assert _same(back.select("symbol", "ts", "open", "high", "low", "close", "volume"),
                 d.select("symbol", "ts", "open", "high", "low", "close", "volume"))
