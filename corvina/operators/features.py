"""Feature encoding: value dictionaries, one-hot slots and labelled vectors.

Every categorical value gets its own slot (no dropped reference level), and
slot indexes follow ascending value order, so they never depend on how the
data is partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The bounded dense solvers stop here: beyond this many slots the d x d
# summaries would no longer be small enough to bring to the driver.
MAX_SLOTS = 4096


def category_dictionaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, idx, offset`` for each column and distinct value.

    One pass: all columns are stacked and de-duplicated together.  Values
    are numbered 0..k-1 in ascending order within their column; ``offset``
    is the number of slots of the columns before it.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                 F.col(c).cast("double").alias("key"), F.col(c).cast("string").alias("value"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("pos").orderBy("key", "value")
    indexed = distinct.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    widths = indexed.groupBy("pos").agg(F.count(F.lit(1)).alias("k"))
    # One row per column: a running sum over the handful of columns.
    offsets = widths.withColumn(
        "offset", F.coalesce(F.sum("k").over(Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)).cast("int"))
    return (indexed.join(offsets.select("pos", "offset"), "pos")
            .select("pos", "column_name", "value", "idx", "offset"))


class TooManySlots(ValueError):
    """There are more one-hot slots than a dense solver takes."""


@dataclass
class SlotLayout:
    """Slot numbering of a one-hot plus numeric feature vector."""

    categorical: list[str]
    numeric: list[str]
    slots: list[str]                      # slot names in index order
    index_of: dict[str, dict[str, int]]   # column -> value text -> slot index

    @property
    def width(self) -> int:
        return len(self.slots)

    def index_columns(self, named: bool = True) -> list[Column]:
        """One ``int`` column per categorical field: the slot index of its value."""
        cols = []
        for c in self.categorical:
            mapping = self.index_of[c]
            m = F.create_map(*[x for v, i in sorted(mapping.items(), key=lambda kv: kv[1])
                               for x in (F.lit(v), F.lit(i))]).cast("map<string,int>")
            e = m[F.col(c).cast("string")]
            cols.append(e.alias(f"_i_{c}") if named else e)
        return cols

    def numeric_index(self, k: int) -> int:
        return len(self.slots) - len(self.numeric) + k


def slot_layout(df: DataFrame, categorical: list[str], numeric: list[str],
                max_slots: int = MAX_SLOTS) -> SlotLayout:
    """Collect the dictionaries (bounded by ``max_slots``) into a slot layout."""
    dic = category_dictionaries(df, categorical)
    rows = dic.orderBy("pos", "idx").limit(max_slots + 1).collect()
    if len(rows) + len(numeric) > max_slots:
        raise TooManySlots(f"more than {max_slots} one-hot slots")
    index_of: dict[str, dict[str, int]] = {c: {} for c in categorical}
    slots: list[str] = []
    for r in rows:
        index_of[r["column_name"]][r["value"]] = r["offset"] + r["idx"]
        slots.append(f"{r['column_name']}={r['value']}")
    return SlotLayout(categorical, numeric, slots + list(numeric), index_of)


def one_hot_rows(df: DataFrame, categorical: list[str], numeric: list[str],
                 key: str = "instant", label: str = "cnt") -> DataFrame:
    """``key, slot, value, label``: one row per non-zero one-hot slot and per numeric field."""
    entries = [F.struct(F.concat(F.lit(f"{c}="), F.col(c).cast("string")).alias("slot"),
                        F.lit(1.0).alias("value")) for c in categorical]
    entries += [F.struct(F.lit(c).alias("slot"), F.col(c).cast("double").alias("value")) for c in numeric]
    return (df.select(key, F.col(label).alias("label"), F.explode(F.array(*entries)).alias("e"))
            .select(key, "e.slot", "e.value", "label"))


def labeled_vectors(df: DataFrame, features: list[str], label: str, key: str = "instant") -> DataFrame:
    """``key, label, features``: the fields as a dense ``array<double>``, label as double."""
    return df.select(key, F.col(label).cast("double").alias("label"),
                     F.array(*[F.col(c).cast("double") for c in features]).alias("features"))
