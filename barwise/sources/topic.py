"""The quote topic and the response cache as sinks and stream sources.

Offline the topic is a Parquet table with the columns a Kafka source
delivers (topic, partition, offset, timestamp, timestampType, key, value);
with ``fmt="kafka"`` the same calls go to a Kafka cluster.  The cache is a
Parquet table keyed by symbol that is only ever appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.schemas import MESSAGES, RESPONSES
from barwise.sources.tables import child_paths, file_system, path_exists, read_snapshot_at

TOPIC = "quotes_5min"

# What one micro-batch takes at most, so that a long backlog is worked off in steps.
MAX_FILES = 1000
MAX_MESSAGES = 5_000_000

_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def encoded_document(body):
    """The body's JSON document re-encoded as UTF-8 bytes; a repeated key keeps its
    later value.  Text that does not parse is sent unchanged."""
    return F.encode(F.coalesce(F.to_json(F.try_parse_json(body)), body), "UTF-8")


def publish(spark: SparkSession, rows: DataFrame, location: str, record: str, fmt: str = "parquet",
            topic: str = TOPIC, timestamp=None, reencode: bool = False,
            options: dict[str, str] | None = None) -> DataFrame:
    """Publish one message per row of ``rows`` (which has a ``body`` column).

    Messages have a null key and the body's UTF-8 bytes as value, or with
    ``reencode`` its JSON document written anew.  With Kafka the broker
    assigns partitions and offsets; the Parquet topic uses the writing task
    as partition and a unique increasing id as offset above those already
    taken.  The highest offset taken is kept in a side table (``_offsets``,
    which topic readers skip), so a publish never scans the topic.  One
    writer per topic.

    The messages are first written to the folder ``record`` with the other
    columns of ``rows``, and sent from there.  Publishing again with a
    whole record, as after a failure, sends the same messages and none that
    the Parquet topic already holds; Kafka may receive some twice.  Returns
    the recorded rows.
    """
    if not path_exists(spark, f"{record}/_SUCCESS"):
        _record(spark, rows, location, record, topic, timestamp, reencode)
    msgs = spark.read.parquet(record)
    if fmt == "kafka":
        (msgs.select("key", "value").write.format("kafka").options(**(options or {}))
         .option("topic", topic).save())
        return msgs
    new = msgs.select(*[f.name for f in MESSAGES.fields])
    if child_paths(spark, location):
        lowest = msgs.agg(F.min("offset")).first()[0]
        sent = read_topic(spark, location).where(F.col("offset") >= F.lit(lowest)).select("partition", "offset")
        new = new.join(sent, ["partition", "offset"], "left_anti").select(new.columns)
    new.write.mode("append").parquet(location)
    return msgs


def _record(spark: SparkSession, rows: DataFrame, location: str, record: str, topic: str,
            timestamp, reencode: bool) -> None:
    """Write the messages of ``rows`` to a folder, with offsets that no other record has."""
    taken = f"{location.rstrip('/')}_offsets"
    base = spark.read.parquet(taken).agg(F.max("next_offset")).first()[0] if path_exists(spark, taken) else 0
    body = F.col("body")
    previous = spark.conf.get(_DUPLICATE_KEYS_CONF, "false")
    spark.conf.set(_DUPLICATE_KEYS_CONF, "true")
    try:
        rows.select(
            "*", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
            (F.lit(base) + F.monotonically_increasing_id()).alias("offset"),
            (F.current_timestamp() if timestamp is None else timestamp).cast("timestamp").alias("timestamp"),
            F.lit(0).alias("timestampType"), F.lit(None).cast("binary").alias("key"),
            (encoded_document(body) if reencode else F.encode(body, "UTF-8")).alias("value"),
        ).write.mode("overwrite").parquet(record)
    finally:
        spark.conf.set(_DUPLICATE_KEYS_CONF, previous)
    top = spark.read.parquet(record).agg(F.max("offset")).first()[0]
    if top is not None:
        spark.createDataFrame([(top + 1,)], "next_offset bigint").coalesce(1).write.mode("append").parquet(taken)


def read_topic(spark: SparkSession, location: str) -> DataFrame:
    """A Parquet topic as a batch table."""
    return spark.read.schema(MESSAGES).parquet(location)


def append_to_cache(spark: SparkSession, entries: DataFrame, cache_path: str) -> None:
    """Append cache entries for symbols the cache does not hold yet.

    Entries already cached are never changed, so writing the same entries
    again adds nothing.
    """
    current = read_snapshot_at(spark, cache_path)
    new = entries.select("symbol", "cached_at", "body").join(
        current.select("symbol"), "symbol", "left_anti")
    new.write.mode("append").parquet(cache_path)


def copy_table(df: DataFrame, location: str) -> str:
    """Write a table to a new location (e.g. to start a cache from an existing one)."""
    df.write.mode("errorifexists").parquet(location)
    return location


def file_stream(spark: SparkSession, location: str, schema, max_files: int | None = None,
                glob: str | None = None) -> DataFrame:
    """A folder of Parquet files as a stream that picks up only new files.

    ``location`` may name one Parquet file; its folder is then watched with
    a filter on its name.
    """
    reader = spark.readStream.schema(schema)
    fs, hpath = file_system(spark, location)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        location, _, glob = location.rpartition("/")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("maxFilesPerTrigger", str(max_files or MAX_FILES)).parquet(location)


def topic_stream(spark: SparkSession, location: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None, max_files: int | None = None) -> DataFrame:
    """The quote topic as a stream from its earliest offset.

    ``fmt="kafka"`` subscribes to the topic from the earliest offset; the
    default reads a Parquet topic folder as a file stream.
    """
    if fmt == "kafka":
        opts = {"subscribe": TOPIC, "startingOffsets": "earliest", "maxOffsetsPerTrigger": str(MAX_MESSAGES)}
        opts.update(options or {})
        return spark.readStream.format("kafka").options(**opts).load()
    return file_stream(spark, location, MESSAGES, max_files)


def response_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream of new files."""
    return file_stream(spark, location, RESPONSES, max_files)
