"""Tables partitioned by date whose dates are replaced by a switch in the catalog.

The catalog says which folder holds a date.  New rows of a date are written to a new folder,
once, and the date is then pointed to it.  Whoever reads a date gets its old rows or its new
ones, a job that stops half-way leaves both whole, and reading never writes.

A table has one writer at a time and lives as long as its catalog: use a persistent one (a
Hive metastore) where it must outlast the session.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barwise.sources.tables import file_system


def name_for(location: str, prefix: str) -> str:
    """A table name that is always the same for a location."""
    return f"{prefix}_{zlib.crc32(location.rstrip('/').encode()):08x}"


class DatedTable:
    """A named table at a location, created if absent and partitioned by its last column, a date.

    Folders that were replaced are removed one replacement later, so that plans made before
    it still work, and only if this object wrote them; others stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = schema.names
        self.date_column = self.columns[-1]
        self.name = name or f"default.{name_for(self.path, 'dated')}"
        self._written: dict = {}
        self._replaced: list[str] = []
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                  f"PARTITIONED BY ({self.date_column}) LOCATION '{self.path}'")

    def read(self) -> DataFrame:
        """All rows of the table."""
        return self.spark.table(self.name)

    def read_dates(self, dates: list) -> DataFrame:
        """The rows of some dates; others are not opened."""
        return self.read().where(F.col(self.date_column).isin(dates))

    def dates_of(self, rows: DataFrame) -> list:
        """The dates in a batch of rows: one value per day, a few thousand at most."""
        return sorted(r[0] for r in rows.select(self.date_column).distinct().collect())

    def _held(self, dates: list) -> set:
        """Those of the dates that the table has rows of, as its catalog knows them."""
        known = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        return {date for date in dates if f"{self.date_column}={date}" in known}

    def _laid_out(self, rows: DataFrame, *order: str) -> DataFrame:
        # Adaptive execution splits large dates over several writers and joins small ones.
        return (rows.select(*self.columns).hint("rebalance", F.col(self.date_column))
                .sortWithinPartitions(self.date_column, *order))

    def _point(self, date, folder: str, known: bool) -> None:
        """Let the catalog take a date's rows from another folder."""
        part = f"PARTITION ({self.date_column} = '{date}')"
        change = f"{part} SET LOCATION" if known else f"ADD {part} LOCATION"
        self.spark.sql(f"ALTER TABLE {self.name} {change} '{folder}'")

    def replace(self, rows: DataFrame, dates: list, *order: str) -> None:
        """Let ``rows`` take the place of all that the table holds for these ``dates``.

        ``rows`` has at least one row for each of them and may come from the table itself.
        """
        folder = f"{self.path}/rows-{uuid.uuid4().hex[:12]}"
        self._laid_out(rows, *order).write.partitionBy(self.date_column).parquet(folder)
        known = self._held(dates)
        spent, self._replaced = self._replaced, []
        for date in dates:
            new = f"{folder}/{self.date_column}={date}"
            self._point(date, new, date in known)
            if date in self._written:
                self._replaced.append(self._written[date])
            self._written[date] = new
        self.spark.catalog.refreshTable(self.name)
        for old in spent:
            fs, hpath = file_system(self.spark, old)
            fs.delete(hpath, True)

    def append(self, rows: DataFrame, *order: str) -> None:
        """Add rows, leaving those of their dates as they are."""
        self._laid_out(rows, *order).write.mode("append").insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)
