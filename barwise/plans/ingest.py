"""Ingestion jobs: screen landed responses, resolve them against the cache,
update the cache and publish one topic message per resolved symbol."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.documents import parse_document
from barwise.operators.decode import deliveries_of, rejects_of, strict_entries
from barwise.operators.ingest import (
    cycle_bounds, first_of_accepted, ingest_cycles, screened, snapshot_hits, snapshot_misses,
)
from barwise.operators.merge import delivery_order_columns
from barwise.operators.report import symbol_report
from barwise.schemas import SERIES_KEY
from barwise.sources.bar_table import BarTable
from barwise.sources.tables import read_snapshot_at
from barwise.sources.topic import append_to_cache, publish, read_topic


class IngestCycle:
    """One ingestion cycle against a cache table and a topic.

    ``run`` screens every landed response, resolves each requested symbol,
    appends the fresh documents to the cache and publishes one message per
    resolved symbol.  The resolution is computed against the cache as it
    was before the cycle; rerunning the cycle adds no second cache entry.
    """

    def __init__(self, spark: SparkSession, cache_path: str, topic_path: str, out: str):
        self.spark = spark
        self.cache_path = cache_path
        self.topic_path = topic_path
        self.out = out.rstrip("/")
        self.record = f"messages-{uuid.uuid4().hex[:12]}"

    def published(self) -> DataFrame:
        """The topic's messages of this cycle, with the symbol each was requested for."""
        manifest = self.spark.read.parquet(f"{self.out}/{self.record}").select("symbol", "partition", "offset")
        return read_topic(self.spark, self.topic_path).join(manifest, ["partition", "offset"])

    def run(self, watchlist: DataFrame, responses: DataFrame, reencode: bool = False) -> DataFrame:
        """Returns the resolved rows.  ``reencode`` publishes each body's JSON written anew.

        The responses are screened once; all later steps read the stored outcome.
        """
        spark = self.spark
        screened(responses).write.mode("overwrite").parquet(f"{self.out}/screened")
        landed = spark.read.parquet(f"{self.out}/screened")
        cache = read_snapshot_at(spark, self.cache_path)
        hits = snapshot_hits(watchlist, cache).select(
            "symbol", F.lit("cache").alias("origin"), F.lit(None).cast("bigint").alias("response_id"),
            "cached_at", "body")
        fresh = snapshot_misses(watchlist, cache).join(first_of_accepted(landed), "symbol").select(
            "symbol", F.lit("fresh").alias("origin"), "response_id", F.col("fetched_at").alias("cached_at"), "body")
        sent = publish(spark, hits.unionByName(fresh), self.topic_path, f"{self.out}/{self.record}", reencode=reencode)
        append_to_cache(spark, sent.where("origin = 'fresh'"), self.cache_path)
        return sent.select("symbol", "origin", "response_id", "body")

    def published_summary(self) -> DataFrame:
        """Per symbol of the cycle, read back from the topic: messages and distinct bar keys."""
        doc = parse_document(F.col("value").cast("string"))
        keys = F.array_distinct(F.map_keys(F.col("_doc")[SERIES_KEY]))
        staged = self.published().select("symbol", doc.alias("_doc"))
        return staged.groupBy("symbol").agg(
            F.count("*").alias("n_messages"),
            F.sum(F.when(keys.isNull(), F.lit(0)).otherwise(F.size(keys))).cast("bigint").alias("n_bars"))


def ingest_cycles_job(spark: SparkSession, watchlist: DataFrame, cache: DataFrame,
                      responses: DataFrame, topic_path: str) -> DataFrame:
    """Replay the hourly ingestion loop and publish one message per cycle row.

    Each row's document is the cached body, or the body of the response
    that first filled the cache for that symbol.  Messages carry the cycle
    start as their timestamp.
    """
    rows = ingest_cycles(watchlist, cache, responses, cycle_bounds(responses))
    starts = rows.where(F.col("origin") == F.lit("fresh")).select(
        "symbol", F.col("response_id").alias("_rid"))
    fresh_bodies = starts.join(
        responses.select(F.col("response_id").alias("_rid"), "body").dropDuplicates(["_rid"]),
        "_rid").select("symbol", "body")
    bodies = cache.select("symbol", "body").join(
        rows.select("symbol").distinct(), "symbol", "left_semi").unionByName(fresh_bodies)
    out = rows.join(bodies, "symbol")
    msgs = publish(spark, out, topic_path, f"{topic_path}_record", timestamp=F.col("cycle"))
    return msgs.select(*rows.columns)


def ingest_to_report(spark: SparkSession, watchlist: DataFrame, cache_path: str,
                     responses: DataFrame, store_bars: DataFrame, root: str) -> DataFrame:
    """End to end: one ingestion cycle, strict decode of the published documents,
    last-write merge into the store and the per-symbol report.

    Rejected bars are quarantined; the merged store and the report are
    written under ``root``.
    """
    root = root.rstrip("/")
    cycle = IngestCycle(spark, cache_path, f"{root}/topic", f"{root}/cycle")
    cycle.run(watchlist, responses)
    strict = strict_entries(cycle.published().drop("symbol")).persist()
    try:
        rejects_of(strict).write.mode("overwrite").parquet(f"{root}/rejects")
        table = BarTable(spark, f"{root}/bars_latest", "last")
        table.seed(store_bars)
        table.merge(delivery_order_columns(deliveries_of(strict)))
    finally:
        strict.unpersist()
    report = symbol_report(table.bars())
    report.write.mode("overwrite").parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def _ingest_to_report_sql() -> str:
    """DuckDB statement of the end-to-end result, used by the tests as an
    independent statement of it (tables registered as views)."""
    from barwise.operators.decode import strict_sql
    from barwise.operators.ingest import INGEST_QUOTES_SQL
    from barwise.operators.report import symbol_report_sql
    from barwise.sources.tables import READ_PRICE_STORE_SQL
    typed = strict_sql(f"SELECT symbol AS req, body AS t FROM ({INGEST_QUOTES_SQL})", "req", "req")
    decoded = f"""
SELECT symbol, ts, open, high, low, close, volume FROM ({typed})
WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND volume IS NOT NULL"""
    merged = f"""
SELECT symbol, ts, open, high, low, close, volume FROM (
  SELECT *, 0 AS src FROM ({READ_PRICE_STORE_SQL}) UNION ALL SELECT *, 1 FROM ({decoded}))
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY src DESC) = 1"""
    return symbol_report_sql(merged)


INGEST_TO_REPORT_SQL = _ingest_to_report_sql()
