"""Readers for the landed tables, with declared columns and typed store bars.

Every reader selects only the columns its callers need, so Parquet scans
read no more than that; filters added later push down to the scan.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.values import bar_time, nan_to_null
from barwise.schemas import SNAPSHOT, VALUE_COLUMNS


def table_path(root: str, name: str) -> str:
    """Location of a named table under a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a named table.

    Parquet files under ``root`` by default.  Any other batch source is
    read through its options: ``jdbc`` takes the table name as ``dbtable``
    (with ``url`` and credentials in ``options``), and connectors such as
    Cassandra take ``table`` and ``keyspace``; ``root`` is then unused.
    """
    opts = dict(options or {})
    if fmt == "parquet":
        return spark.read.options(**opts).parquet(table_path(root, name))
    if fmt == "jdbc":
        opts.setdefault("dbtable", name)
    else:
        opts.setdefault("table", name)
    return spark.read.format(fmt).options(**opts).load()


def write_table(df: DataFrame, root: str, name: str, mode: str = "append", fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write a table by name, to Parquet under ``root`` or to any batch sink by options
    (the same naming rules as ``read_table``)."""
    opts = dict(options or {})
    if fmt == "parquet":
        df.write.mode(mode).options(**opts).parquet(table_path(root, name))
        return
    if fmt == "jdbc":
        opts.setdefault("dbtable", name)
    else:
        opts.setdefault("table", name)
    df.write.format(fmt).mode(mode).options(**opts).save()


def spread(df: DataFrame, location: str) -> DataFrame:
    """Deal a small table that landed as one or two files over the cluster's cores.

    Parsing documents is the costly step, and Spark cannot cut a small file.  A table larger
    than one input split is returned as it is: its splits follow ``spark.sql.files.*``, and no
    document of it is shuffled before it is parsed.
    """
    spark = df.sparkSession
    fs, hpath = file_system(spark, location)
    split = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    if fs.getContentSummary(hpath).getLength() > split:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The quote topic as landed: one row per message."""
    return read_table(spark, root, "quote_messages")


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed provider responses, one row per landing (a response may land twice)."""
    return read_table(spark, root, "quote_responses")


def read_watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def file_system(spark: SparkSession, path: str):
    """The file system the cluster uses for a path, and the path as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses for it."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath)


def child_paths(spark: SparkSession, path: str) -> list[str]:
    """The entries of a folder; none if it does not exist."""
    fs, hpath = file_system(spark, path)
    return [s.getPath().toString() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_snapshot_at(spark: SparkSession, path: str) -> DataFrame:
    """The response cache at a location, one row per symbol.

    A cache that does not exist yet reads as an empty table with the same
    columns instead of failing.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SNAPSHOT)
    return spark.read.schema(SNAPSHOT).parquet(path).select("symbol", "cached_at", "body")


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The response cache table of a folder of tables."""
    return read_snapshot_at(spark, table_path(root, "quote_cache"))


def store_bars(price_store: DataFrame) -> DataFrame:
    """Typed bars of the last-write store.

    Keys whose text is not an exact, real bar time are left out; the 32-bit
    values are widened exactly to DOUBLE with NaN as null.
    """
    ts = bar_time(F.col("timestamp"))
    return (price_store
            .select(F.col("symbol"), ts.alias("ts"),
                    *[nan_to_null(F.col(c)).alias(c) for c in VALUE_COLUMNS])
            .where(F.col("ts").isNotNull()))


def ledger_bars(price_ledger: DataFrame) -> DataFrame:
    """Typed bars of the first-write store, NaN as null."""
    return price_ledger.select(
        F.col("symbol"), F.col("timestamp").cast("timestamp_ntz").alias("ts"),
        *[F.when(~F.isnan(F.col(c)), F.col(c).cast("double")).alias(c) for c in VALUE_COLUMNS])


def _time_text(t) -> str:
    """A range end as text; bars lie on whole seconds, so a fraction counts as the next one."""
    if getattr(t, "microsecond", 0):
        t = t.replace(microsecond=0) + timedelta(seconds=1)
    return t.strftime("%Y-%m-%d %H:%M:%S") if hasattr(t, "strftime") else str(t)


def read_store_bars(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Typed store bars, optionally only those with start <= ts < end.

    The store keys bars by their text, which is fixed-width and so sorts as
    the times do; the range is also applied to the raw text, where it
    reaches the Parquet scan and skips row groups by their statistics.
    """
    raw = read_table(spark, root, "price_store")
    if start is not None:
        raw = raw.where(F.col("timestamp") >= F.lit(_time_text(start)))
    if end is not None:
        raw = raw.where(F.col("timestamp") < F.lit(_time_text(end)))
    return store_bars(raw)


def read_ledger_bars(spark: SparkSession, root: str) -> DataFrame:
    return ledger_bars(read_table(spark, root, "price_ledger"))


# DuckDB statements of the typed store scans, used by the tests as an
# independent statement of the same rows (tables registered as views).
BAR_TIME_REGEX = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# NaN is recognised from the value's text: DuckDB can fold isnan() to false
# from Parquet column statistics, which leave NaN out.
def _sql_nan_to_null(c: str, cast: str = "") -> str:
    value = f"CAST({c} AS DOUBLE)" if cast else c
    return f"CASE WHEN lower(CAST({c} AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE {value} END AS {c}"


READ_PRICE_STORE_SQL = f"""
SELECT symbol, TRY_CAST("timestamp" AS TIMESTAMP) AS ts,
       {", ".join(_sql_nan_to_null(c, "double") for c in VALUE_COLUMNS)}
FROM price_store
WHERE regexp_full_match("timestamp", '{BAR_TIME_REGEX}')
  AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL
"""

READ_PRICE_LEDGER_SQL = f"""
SELECT symbol, CAST("timestamp" AS TIMESTAMP) AS ts,
       {", ".join(_sql_nan_to_null(c) for c in VALUE_COLUMNS)}
FROM price_ledger
"""
