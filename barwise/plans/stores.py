"""The loader: strict decode of the topic into the last-write and first-write stores.

The loader is a Structured Streaming job over the topic with a checkpoint,
so a rerun or a restart after a failure continues where it stopped.  Each
micro-batch is decoded once (persisted), its rejects are written to the
quarantine table, and its valid bars are merged into both stores: the
last-write store keeps each key's latest delivery, the first-write store
its first.  Every write is idempotent, so a batch that fails between the
two store writes and is run again ends with the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.decode import deliveries_of, rejects_of, strict_entries
from barwise.operators.merge import LOAD_QUOTES_TO_STORES_SQL, delivery_order_columns
from barwise.schemas import REJECTS, VALUE_COLUMNS
from barwise.sources.bar_table import create_bar_tables
from barwise.sources.dated_table import name_for
from barwise.sources.tables import path_exists
from barwise.sources.topic import topic_stream


class BarStores:
    """Both keyed bar stores and the quarantine table under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        """``namespace`` holds the tables' names; by default each root has its own."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace or name_for(self.root, "quotes")
        self.latest, self.first = create_bar_tables(spark, self.root, self.namespace)
        self.rejects_path = f"{self.root}/rejects"

    def seed(self, store_bars: DataFrame | None = None, ledger_bars: DataFrame | None = None) -> None:
        """Load earlier history into the tables that do not hold theirs yet."""
        for table, bars in ((self.latest, store_bars), (self.first, ledger_bars)):
            if bars is not None:
                table.seed(bars)

    def write_rejects(self, rejects: DataFrame, batch_id: int) -> None:
        """Quarantine the rejects of one batch; running the batch again replaces them."""
        (rejects.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.rejects_path))

    def read_rejects(self) -> DataFrame:
        if not path_exists(self.spark, self.rejects_path):
            return self.spark.createDataFrame([], REJECTS)
        return self.spark.read.parquet(self.rejects_path).select(*[f.name for f in REJECTS.fields])

    def load_batch(self, messages: DataFrame, batch_id: int, stores=("latest", "first"),
                   fail_between=None) -> None:
        """Decode one batch of messages strictly and write it to the stores."""
        # Only rejects need the text of a bar time; the valid rows are kept without it.
        strict = strict_entries(messages).withColumn(
            "ts_text", F.when(F.col("reason").isNotNull(), F.col("ts_text"))).persist()
        try:
            self.write_rejects(rejects_of(strict), batch_id)
            deliveries = delivery_order_columns(deliveries_of(strict))
            if "latest" in stores:
                touched = deliveries.select(F.to_date("ts").alias(self.latest.date_column))
                self.latest.merge(deliveries, self.latest.dates_of(touched))
            if fail_between is not None:
                fail_between(batch_id)
            if "first" in stores:
                self.first.insert_absent(deliveries)
        finally:
            strict.unpersist()

    def combined(self) -> DataFrame:
        """Both stores as rows tagged 'latest' or 'first'."""
        a = self.latest.bars().select(F.lit("latest").alias("store"), "symbol", "ts", *VALUE_COLUMNS)
        b = self.first.bars().select(F.lit("first").alias("store"), "symbol", "ts", *VALUE_COLUMNS)
        return a.unionByName(b)


def run_stream_load(spark: SparkSession, stores: BarStores, messages_location: str,
                    checkpoint: str, fmt: str = "parquet", max_files: int | None = None,
                    stores_to_write=("latest", "first"), fail_between=None,
                    retries: int = 3) -> None:
    """Load every available message through a checkpointed stream, then stop.

    A failed micro-batch stops the query; it is started again from the
    checkpoint, which runs the failed batch again.
    """
    attempt = 0
    while True:
        stream = topic_stream(spark, messages_location, fmt, max_files=max_files)
        query = (stream.writeStream
                 .foreachBatch(lambda df, bid: stores.load_batch(df, bid, stores_to_write, fail_between))
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
            return
        except Exception:
            attempt += 1
            if attempt > retries:
                raise


def load_quotes_to_stores(spark: SparkSession, messages_location: str, store_bars: DataFrame,
                          ledger_bars: DataFrame, root: str, fmt: str = "parquet",
                          max_files: int | None = None) -> DataFrame:
    """Create both stores if absent, seed them with their earlier history, load
    the topic, and return both stores (columns: store, symbol, ts, OHLCV)."""
    stores = BarStores(spark, root)
    stores.seed(store_bars, ledger_bars)
    run_stream_load(spark, stores, messages_location, f"{stores.root}/_checkpoints/loader",
                    fmt, max_files)
    return stores.combined()


def bars_by_name(spark: SparkSession, namespace: str) -> DataFrame:
    """What both stores hold per symbol, read by table name.

    A bar is revised when the stores hold different closes for it, as 32-bit floats.
    Columns: symbol, n_latest, n_first, n_revised, last_ts.
    """
    latest, first = (spark.table(f"{namespace}.bars_{name}").select(
        "symbol", "ts", F.struct(F.col("close").cast("float")).alias(name)) for name in ("latest", "first"))
    # The structs are null only where the store lacks the bar.
    return latest.join(first, ["symbol", "ts"], "full_outer").groupBy("symbol").agg(
        F.count("latest").alias("n_latest"), F.count("first").alias("n_first"),
        F.count_if(F.col("latest") != F.col("first")).alias("n_revised"), F.max("ts").alias("last_ts"))


def insert_absent_into(spark: SparkSession, deliveries: DataFrame, root: str, name: str,
                       fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """First-write load into any table that holds (symbol, ts) and the five values.

    For stores outside the Parquet bar tables (a JDBC database, a
    wide-column store): each key's first delivery is computed, the keys
    the table already holds are read, and only absent keys are appended.
    The table keeps no delivery order, so batches must arrive in delivery
    order for the result to be independent of batching.
    """
    from barwise.operators.merge import first_bars
    from barwise.sources.tables import read_table, write_table
    candidates = first_bars(deliveries)
    try:
        held = read_table(spark, root, name, fmt, options).select("symbol", "ts")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        held = None
    new = candidates if held is None else candidates.join(held, ["symbol", "ts"], "left_anti")
    write_table(new.select("symbol", "ts", *VALUE_COLUMNS), root, name, "append", fmt, options)


# DuckDB statement of ``bars_by_name`` after a load, used by the tests.
BARS_BY_NAME_SQL = f"""
WITH s AS ({LOAD_QUOTES_TO_STORES_SQL}),
k AS (SELECT symbol, ts, count(*) FILTER (store = 'latest') AS l, count(*) FILTER (store = 'first') AS f,
             max(CAST(close AS FLOAT)) FILTER (store = 'latest') AS cl,
             max(CAST(close AS FLOAT)) FILTER (store = 'first') AS cf FROM s GROUP BY symbol, ts)
SELECT symbol, CAST(sum(l) AS BIGINT) AS n_latest, CAST(sum(f) AS BIGINT) AS n_first,
       count(*) FILTER (l = 1 AND f = 1 AND cl IS DISTINCT FROM cf) AS n_revised, max(ts) AS last_ts
FROM k GROUP BY symbol"""
