"""The change history of a table that is loaded again and again.

The history is a warehouse table that only grows by what changed: a load adds
its new versions of rows, and the ends of those that it no longer holds.
Nothing written earlier is touched, and a load that is repeated replaces its own part.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvina.session import scratch_path


class RowHistory:
    """Versions of keyed rows with their periods, in the warehouse table ``name``.

    The table has the rows' own columns, ``valid_from``, ``valid_to`` and
    ``loaded``, the date of the load that wrote a row.  New versions have no ``valid_to``; an
    end repeats its version's key and ``valid_from``.  Each load also writes
    a row without a key, so that it has a part to replace even if nothing changed.
    """

    def __init__(self, spark: SparkSession, name: str, key: str = "id", location: str | None = None):
        self.spark, self.name, self.key, self.location = spark, name, key, location

    def _versions(self, before: dt.date | None = None) -> DataFrame:
        """All versions that loads before a date, or all loads, have written, with their periods."""
        rows = self.spark.table(self.name).where(F.col(self.key).isNotNull())
        if before:
            rows = rows.where(F.col("loaded") < before)
        ends = rows.where("valid_to is not null").select(self.key, "valid_from", "valid_to")
        return rows.where("valid_to is null").drop("valid_to", "loaded").join(ends, [self.key, "valid_from"], "left")

    def take_in(self, rows: DataFrame, date: dt.date) -> None:
        """Compare a load with the versions that are valid, and write what changed.

        Loads come in the order of their dates; the latest can come again.  Rows
        without a key are left out.  Of several rows with one key, the
        smallest counts, column by column.
        """
        others = [c for c in rows.columns if c != self.key]
        load = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.min(F.struct(*others)).alias("new"))
        if self.spark.catalog.tableExists(self.name):
            latest = self.spark.table(self.name).agg(F.max("loaded")).first()[0]
            if latest and latest > date:
                raise ValueError(f"the load of {date} comes after that of {latest}")
            valid = self._versions(before=date).where("valid_to is null") \
                .select(self.key, "valid_from", F.struct(*others).alias("old"))
        else:
            valid = load.select(self.key, F.lit(date).alias("valid_from"), F.col("new").alias("old")).where("false")
        both = load.join(valid, self.key, "full_outer")
        same: Column = reduce(lambda a, b: a & b, [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in others],
                              F.col("new").isNotNull() & F.col("old").isNotNull())
        changed = both.where(~same)
        day, none = F.lit(date), F.lit(None).cast("date")
        added = changed.where("new is not null").select(self.key, "new.*", day.alias("valid_from"), none.alias("valid_to"))
        ended = changed.where("old is not null").select(self.key, "old.*", "valid_from", day.alias("valid_to"))
        mark = self.spark.createDataFrame([()], "struct<>").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in added.schema])
        part = added.unionByName(ended).unionByName(mark).withColumn("loaded", day)
        # The table cannot be written while it is read, so the changes are saved first.
        saved = scratch_path(self.spark, "changed-rows")
        part.write.parquet(saved)
        part = self.spark.read.schema(part.schema).parquet(saved)
        if self.spark.catalog.tableExists(self.name):
            columns = [c for c in self.spark.table(self.name).columns if c != "loaded"]
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (loaded = DATE '{date}') SELECT * FROM {{part}}",
                           part=part.select(columns))
        else:
            writer = part.write.partitionBy("loaded")
            (writer.option("path", self.location) if self.location else writer).saveAsTable(self.name)

    def periods(self) -> DataFrame:
        """Every version with the dates from which and until which it was valid; the last is null while it is."""
        versions = self._versions()
        return versions.select([c for c in self.spark.table(self.name).columns if c != "loaded"])
