"""Keyed bar tables: one row per (symbol, ts), partitioned by trade date, read by name.

A merge reads the dates it touches, resolves them with the new rows by the table's conflict
rule and replaces them; other dates are not opened.  Each row keeps the delivery order of
the values it holds, so a later batch that carries an older delivery cannot overwrite a
newer one, and replaying a batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.merge import KEY, order_key, resolve, seeded
from barwise.schemas import BAR_TABLE, ORDER_COLUMNS, VALUE_COLUMNS
from barwise.sources.dated_table import DatedTable

SEEDED = "bars.seeded"


def create_bar_tables(spark: SparkSession, root: str, namespace: str = "quotes") -> tuple[BarTable, BarTable]:
    """Create the namespace and both keyed bar tables if absent; idempotent.

    Returns the last-write table ``bars_latest`` and the first-write table ``bars_first``.
    """
    root = root.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{root}/{namespace}.db'")
    return (BarTable(spark, f"{root}/bars_latest", "last", f"{namespace}.bars_latest"),
            BarTable(spark, f"{root}/bars_first", "first", f"{namespace}.bars_first"))


class BarTable(DatedTable):
    """A keyed bar table at a location, with a conflict rule of ``last`` or ``first``."""

    def __init__(self, spark: SparkSession, path: str, policy: str, name: str | None = None):
        if policy not in ("last", "first"):
            raise ValueError(f"unknown conflict policy: {policy}")
        super().__init__(spark, path, BAR_TABLE, name)
        self.policy = policy

    def bars(self) -> DataFrame:
        """The table as typed bars."""
        return self.read().select(*KEY, *VALUE_COLUMNS)

    def seed(self, bars: DataFrame) -> None:
        """Load the bars of an earlier store, which count as older than any delivery, once.

        The table notes a whole seed among its properties; one that stopped is done again.
        """
        if self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").where(F.col("key") == SEEDED).isEmpty():
            self.merge(seeded(bars))
            self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{SEEDED}' = 'true')")

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.select(*KEY, *VALUE_COLUMNS, *ORDER_COLUMNS, F.to_date("ts").alias(self.date_column))

    def _incoming(self, updates: DataFrame) -> DataFrame:
        return self._dated(resolve(updates, self.policy)).persist()

    def _merge_dates(self, rows: DataFrame, dates: list) -> None:
        merged = resolve(self.read_dates(dates).unionByName(rows), self.policy)
        self.replace(self._dated(merged), dates, *KEY)

    def merge(self, updates: DataFrame, dates: list | None = None) -> None:
        """Merge ordered rows (bars plus order columns) into the table.

        Only the dates the updates touch are read and rewritten.  A caller that holds the updates
        computed can name their ``dates``; they are then resolved once, together with the table's rows.
        """
        if dates is not None:
            if dates:
                self._merge_dates(self._dated(updates), dates)
            return
        incoming = self._incoming(updates)
        try:
            dates = self.dates_of(incoming)
            if self._held(dates):
                self._merge_dates(incoming, dates)
            elif dates:
                # The table has nothing that the new rows could meet.
                self.replace(incoming, dates, *KEY)
        finally:
            incoming.unpersist()

    def insert_absent(self, updates: DataFrame) -> None:
        """First-write load: append the keys that the table lacks, and write no others.

        Only where a batch brings an earlier delivery of a key that another batch added are
        its dates rewritten, so that the result does not depend on how deliveries were batched.
        """
        if self.policy != "first":
            raise ValueError("insert_absent is the first-write rule")
        incoming = self._incoming(updates)
        try:
            dates = self.dates_of(incoming)
            if not dates:
                return
            held = self.read_dates(dates).select(*KEY, order_key().alias("_held"))
            earlier = incoming.join(held, KEY).where("_held.delivered = 1").where(order_key() < F.col("_held"))
            if earlier.isEmpty():
                self.append(incoming.join(held, KEY, "left_anti"), *KEY)
            else:
                self._merge_dates(incoming, dates)
        finally:
            incoming.unpersist()
