"""Structured Streaming jobs over the quote topic and the landed responses.

Every job reads its source from the earliest offset (or the first file),
keeps its progress in a checkpoint folder and writes with a sink that
survives restarts: the file sink is exactly-once, and ``foreachBatch``
writers are idempotent per batch id or per key.  No watermark is used:
bars of any age are accepted, and the keyed tables are the only state.

Each ``run_*`` function starts a query with ``trigger(availableNow=True)``,
which processes everything available in one or more micro-batches and
stops; on a live cluster the same query runs with a processing-time
trigger instead.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.operators.decode import decode_bars, decode_bars_float32, reject_bad_bars, renest_bars, \
    decode_deliveries
from barwise.operators.ingest import first_accepted, screened, snapshot_hits, snapshot_misses
from barwise.operators.merge import CURRENT_BARS_SQL, delivery_order_columns, late_messages, newest_of_messages
from barwise.functions.values import utc_date
from barwise.session import materialize
from barwise.sources.bar_table import BarTable
from barwise.sources.dated_table import DatedTable
from barwise.sources.tables import child_paths, path_exists, read_snapshot_at
from barwise.sources.topic import append_to_cache, file_stream, publish


def _run(writer, retries: int = 0) -> None:
    """Start a configured stream writer and wait until it has processed everything.

    A query that fails is started again from its checkpoint up to
    ``retries`` times; the failed micro-batch then runs again.
    """
    attempt = 0
    while True:
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def run_stream_bars(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Stateless append stream: each message's bars as typed rows, duplicates kept."""
    _run(_file_sink(decode_bars(messages), out, checkpoint))
    return spark.read.parquet(out)


def print_row(row: Row) -> None:
    """Write a row's values as one line to the log of the executor that holds it.

    Python workers do not buffer what they print, so the line is put together first: one
    write for each row, not one for each value and blank.
    """
    sys.stdout.write(" ".join(map(str, row)) + "\n")
    sys.stdout.flush()


def run_quotes_to_console(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                          show: Callable[[Row], None] = print_row) -> DataFrame:
    """The stream job as a console job: lenient 32-bit flatten, every bar printed as it comes.

    The rows are appended to a file sink, so that they can be read back, and printed from there:
    each message is parsed once.  Tasks print their own rows, so none passes through the driver.
    Both sinks have their own checkpoint.
    """
    bars = decode_bars_float32(messages)
    _run(_file_sink(bars, out, f"{checkpoint}/file"))
    written = file_stream(spark, out, bars.schema)
    _run(written.writeStream.foreach(show).option("checkpointLocation", f"{checkpoint}/printed"))
    return spark.read.parquet(out)


def run_print_raw_messages(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                           show: Callable[[Row], None] = print_row) -> DataFrame:
    """The debug consumer: every message decoded to text and printed by the task that reads it."""
    text = messages.select("partition", "offset", "timestamp",
                           F.col("value").cast("string").alias("text"))
    _run(text.select("text").writeStream.foreach(show).option("checkpointLocation", f"{checkpoint}/console"))
    _run(_file_sink(text, out, f"{checkpoint}/file"))
    return spark.read.parquet(out)


def run_stream_rejects(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Streaming quarantine: refused messages and bars with their reason, each once."""
    _run(_file_sink(reject_bad_bars(messages), out, checkpoint))
    return spark.read.parquet(out)


def run_stream_screen(spark: SparkSession, responses: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Screen responses as their files land; a response_id landed twice gives one row.

    The response_id de-duplication is streaming state kept in the
    checkpoint (use the RocksDB state store provider for large states).
    """
    s = screened(responses).select("response_id", "symbol", "fetched_at", "status")
    _run(_file_sink(s.dropDuplicates(["response_id"]), out, checkpoint))
    return spark.read.parquet(out)


def run_stream_keyed(spark: SparkSession, messages: DataFrame, table_path: str, policy: str,
                     checkpoint: str) -> DataFrame:
    """Keep a keyed bar table up to date from the topic.

    ``last``: each key holds its latest delivery; a message that arrives in
    a later batch but is earlier in delivery order does not overwrite it.
    ``first``: absent keys are inserted and later revisions ignored.
    """
    table = BarTable(spark, table_path, policy)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = delivery_order_columns(decode_deliveries(batch))
        if policy == "last":
            table.merge(rows)
        else:
            table.insert_absent(rows)

    _run(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return table.bars()


def run_stream_late_bars(spark: SparkSession, messages: DataFrame, state: str, out: str, checkpoint: str) -> DataFrame:
    """The late-message audit, kept up to date as messages stream in.

    ``state`` keeps one small row per message and each day's newest bar time of every
    symbol, in one folder per UTC day however many batches brought its messages.  A batch
    judges the days from its earliest message on, with what earlier days delivered carried
    in; on a live topic that is the current day.  A message that arrives out of order so
    adds or corrects the rows of those after it.  Running a batch again changes nothing.
    """
    columns = "partition int, offset bigint, symbol string, newest_ts timestamp_ntz, prior_newest_ts timestamp_ntz"
    newest = "symbol string, timestamp timestamp, newest_ts timestamp_ntz, day date"
    seen = DatedTable(spark, f"{state}/messages", StructType.fromDDL(f"partition int, offset bigint, {newest}"))
    days = DatedTable(spark, f"{state}/days", StructType.fromDDL(newest))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = materialize(newest_of_messages(decode_deliveries(batch)).withColumn("day", utc_date(F.col("timestamp"))))
        touched = seen.dates_of(new)
        if not touched:
            return
        seen.replace(seen.read_dates(touched).unionByName(new.select(seen.columns)).distinct(), touched, "offset")
        days.replace(seen.read_dates(touched).groupBy("day", "symbol").agg(
            F.max("timestamp").alias("timestamp"), F.max("newest_ts").alias("newest_ts")), touched, "symbol")
        judged = seen.read().where(F.col("day") >= touched[0])
        carried = days.read().where(F.col("day") < touched[0])
        late = late_messages(judged.unionByName(carried, allowMissingColumns=True)).where("offset IS NOT NULL")
        (late.join(judged.select("partition", "offset", "day"), ["partition", "offset"])
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))

    _run(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    if not path_exists(spark, out):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(out).select("partition", "offset", "symbol", "newest_ts", "prior_newest_ts")


def run_stream_price_alerts(spark: SparkSession, messages: DataFrame, state: str, checkpoint: str,
                            least: float = 0.05) -> DataFrame:
    """Alerts for stocks that move by ``least`` or more from their previous day's close.

    ``state`` keeps the current bars and, for every symbol and trading day, the last close and
    the first bar that moved so far.  A batch brings the days from the earliest one it touches
    up to date; on a live topic that is the current day.  So late or revised bars add, correct
    or withdraw alerts, and running a batch again changes nothing.  Columns: symbol, day, ts,
    prev_close, close, change.
    """
    bars = BarTable(spark, f"{state}/bars", "last")
    days = DatedTable(spark, f"{state}/days", StructType.fromDDL(
        "symbol string, last_close double, prev_close double, ts timestamp_ntz, close double, day date"))

    def write(batch: DataFrame, batch_id: int) -> None:
        new = materialize(delivery_order_columns(decode_deliveries(batch)))
        first = new.agg(F.min(F.to_date("ts"))).first()[0]
        if first is None:
            return
        bars.merge(new)
        current = bars.read().where(F.col("trade_date") >= first).select(
            "symbol", "ts", F.when(F.col("close") > 0, F.col("close")).alias("close"), F.col("trade_date").alias("day"))
        closes = current.groupBy("symbol", "day").agg(
            F.max_by("close", F.when(F.col("close").isNotNull(), F.col("ts"))).alias("last_close"))
        carried = days.read().where((F.col("day") < first) & F.col("last_close").isNotNull()).groupBy("symbol").agg(
            F.max("day").alias("day"), F.max_by("last_close", "day").alias("last_close"))
        earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        known = closes.unionByName(carried).withColumn(
            "prev_close", F.last("last_close", ignorenulls=True).over(earlier)).where(F.col("day") >= first)
        moved = F.abs(F.col("close") / F.col("prev_close") - 1) >= least
        when = F.when(moved, F.col("ts"))
        rows = materialize(current.join(known, ["symbol", "day"]).groupBy("symbol", "day", "last_close", "prev_close").agg(
            F.min(when).alias("ts"), F.min_by("close", when).alias("close")))
        days.replace(rows, days.dates_of(rows), "symbol")

    _run(messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    return days.read().where(F.col("ts").isNotNull()).select(
        "symbol", "day", "ts", "prev_close", "close", (F.col("close") / F.col("prev_close") - 1).alias("change"))


# DuckDB statement of the alerts of a whole topic, used by the tests.
PRICE_ALERTS_SQL = f"""
WITH b AS (SELECT symbol, CAST(ts AS DATE) AS day, ts, close FROM ({CURRENT_BARS_SQL}) WHERE close > 0),
d AS (SELECT symbol, day, lag(arg_max(close, ts)) OVER (PARTITION BY symbol ORDER BY day) AS prev_close
      FROM b GROUP BY symbol, day)
SELECT symbol, day, ts, prev_close, close, close / prev_close - 1 AS change FROM b JOIN d USING (symbol, day)
WHERE abs(close / prev_close - 1) >= 0.05 QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY ts) = 1"""


def run_micro_batch_renest(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str,
                           fail_once_at: int | None = None, show_rows: int = 5) -> DataFrame:
    """Per micro-batch callback turning each delivered bar into a one-bar document.

    The callback shows the batch and writes its documents as the batch's
    own partition, replacing it when the batch runs again.  An error in the
    callback fails the batch; the query is started again from its
    checkpoint and the batch is retried, not skipped.  ``fail_once_at``
    makes the callback fail once on that batch id, to exercise the retry.
    """
    failed: set[int] = set()

    def callback(batch: DataFrame, batch_id: int) -> None:
        docs = renest_bars(decode_deliveries(batch))
        docs.show(show_rows, truncate=False)
        if fail_once_at is not None and batch_id == fail_once_at and batch_id not in failed:
            failed.add(batch_id)
            raise RuntimeError(f"callback failed in batch {batch_id}")
        (docs.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    _run(messages.writeStream.foreachBatch(callback).option("checkpointLocation", checkpoint),
         retries=3)
    return spark.read.parquet(out).select("partition", "offset", "ts", "doc")


def run_stream_ingest(spark: SparkSession, responses: DataFrame, watchlist: DataFrame,
                      cache_path: str, published_path: str, topic_path: str,
                      checkpoint: str) -> DataFrame:
    """Continuous ingestion: as responses land, publish each requested symbol once.

    The published messages and the cache are the state.  Each batch takes
    the cached documents not yet published and, for symbols neither cached
    nor published, the first accepted response of the batch.  It records
    them in its own folder of ``published_path``, sends them from there and
    adds the new ones to the cache.  A batch that runs again after a failure
    finds its record and sends only what the topic lacks.
    """
    columns = "symbol string, origin string, response_id bigint, body string"

    def write(batch: DataFrame, batch_id: int) -> None:
        cache = read_snapshot_at(spark, cache_path)
        hits = snapshot_hits(watchlist, cache).select(
            "symbol", F.lit("cache").alias("origin"), F.lit(None).cast("bigint").alias("response_id"),
            "cached_at", "body")
        fresh = snapshot_misses(watchlist, cache).join(first_accepted(batch), "symbol").select(
            "symbol", F.lit("fresh").alias("origin"), "response_id", F.col("fetched_at").alias("cached_at"), "body")
        rows = hits.unionByName(fresh)
        earlier = [p for p in child_paths(spark, published_path) if int(p.rpartition("=")[2]) < batch_id]
        if earlier:
            rows = rows.join(spark.read.parquet(*earlier).select("symbol"), "symbol", "left_anti")
        sent = publish(spark, rows, topic_path, f"{published_path}/batch={batch_id}")
        append_to_cache(spark, sent.where("origin = 'fresh'"), cache_path)

    _run(responses.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))
    if not path_exists(spark, published_path):
        return spark.createDataFrame([], columns)
    return spark.read.parquet(published_path).select("symbol", "origin", "response_id", "body")


__all__ = [
    "run_stream_bars", "run_quotes_to_console", "run_print_raw_messages", "run_stream_rejects",
    "run_stream_screen", "run_stream_keyed", "run_stream_late_bars", "run_stream_price_alerts",
    "run_micro_batch_renest", "run_stream_ingest",
]
