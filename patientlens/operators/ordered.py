"""Numbering, running totals and values carried along a global order, without a single task.

A global ``row_number()`` window moves the whole table into one partition.
Here Spark range-partitions the rows by all ordering columns, so even many rows
that share the first one spread over tasks.  The sorted rows are stored once
with the number of their range and their place in it; the sizes of the ranges,
one small row each, then give every range its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientlens.session import materialize

# The stored ids ascend with the order, and partitions begin at multiples of 2 ** 33: a range is a slice of a partition.
_PLACE_BITS = 14
TASK_ROWS = 1 << 17


def in_ranges(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """The rows, stored, with ``_range`` and ``_place`` (from 0) in ascending order, NULLs first."""
    order = [F.asc_nulls_first(c) for c in order_cols]
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(ranges.withColumn("_id", F.monotonically_increasing_id()), "ranges")
    return (stored.withColumn("_range", F.shiftright("_id", _PLACE_BITS))
            .withColumn("_place", F.col("_id").bitwiseAND((1 << _PLACE_BITS) - 1)).drop("_id"))


def in_tasks(rows: DataFrame) -> DataFrame:
    """The rows of ``in_ranges`` dealt to tasks by whole ranges, about ``TASK_ROWS`` to each, for ``carry``.

    Sorting needs far more memory than rows take when shuffled, so tasks aren't merged by their shuffled size.
    """
    return rows.repartition(rows.count() // TASK_ROWS + 1, "_range")


def number_rows(rows: DataFrame, out_col: str) -> DataFrame:
    """Number the rows of ``in_ranges`` from 1.  The broadcast offset table has one row per range."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").count().select(
        "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    number = (F.col("_offset") + F.col("_place") + 1).cast("bigint")
    return rows.join(F.broadcast(offsets), "_range").withColumn(out_col, number).drop("_offset")


def dense_number(df: DataFrame, order_cols: list[str], out_col: str = "RowKey") -> DataFrame:
    """Number rows 1..n in ``order_cols`` order (ascending, NULLs first).

    Rows equal in every ordering column take adjacent numbers in either order;
    otherwise the numbering does not depend on how the input is partitioned.
    """
    return number_rows(in_ranges(df, order_cols), out_col).drop("_range", "_place")


def carry(rows: DataFrame, key_col: str, values: dict[str, Column], *,
          skip_own: bool = False, backwards: bool = False) -> DataFrame:
    """Add to each row the nearest non-NULL value among its key's rows up to it, for each of ``values``.

    ``rows`` come from ``in_ranges``, ordered by ``key_col`` first, and best through ``in_tasks``.  ``skip_own`` leaves out the row's own
    value; ``backwards`` looks at the rows from it on instead.  A key's rows may fill many ranges: each
    range is passed by its own task, and only its last value goes on, in a table of one row per range.
    """
    range_, place = (-F.col(c) if backwards else F.col(c) for c in ("_range", "_place"))
    # A value travels with its key, so those of the key before it can be told.
    marked = rows.withColumns({f"_own_{c}": F.when(value.isNotNull(), F.struct(F.col(key_col).alias("key"), value.alias("value")))
                               for c, value in values.items()})
    last = [F.max_by(f"_own_{c}", F.when(F.col(f"_own_{c}").isNotNull(), place)).alias(f"_from_{c}") for c in values]
    before = Window.orderBy(range_).rowsBetween(Window.unboundedPreceding, -1)
    carried = marked.groupBy("_range").agg(*last).select(
        "_range", *(F.last(f"_from_{c}", ignorenulls=True).over(before).alias(f"_from_{c}") for c in values))
    here = Window.partitionBy("_range").orderBy(place).rowsBetween(
        Window.unboundedPreceding, -1 if skip_own else Window.currentRow)

    def nearest(name: str) -> Column:
        found = F.coalesce(F.last(f"_own_{name}", ignorenulls=True).over(here), f"_from_{name}")
        return F.when(found["key"].eqNullSafe(F.col(key_col)), found["value"])

    return (marked.join(F.broadcast(carried), "_range").withColumns({c: nearest(c) for c in values})
            .drop(*(f"{kind}_{c}" for kind in ("_own", "_from") for c in values)))


def running_count(df: DataFrame, partition_cols: list[str], order_cols: list[str],
                  weight_col: str, out_col: str = "cum") -> DataFrame:
    """Inclusive running sum of ``weight_col`` per ``partition_cols`` in ``order_cols`` order.

    ``order_cols`` should make rows of a group unique (as after a group-by on
    them).  Each range of a group is summed by its own task.
    """
    rows = in_ranges(df, [*partition_cols, *order_cols])
    within = (Window.partitionBy(*partition_cols, "_range").orderBy("_place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (Window.partitionBy(*partition_cols).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = rows.groupBy(*partition_cols, "_range").agg(F.sum(weight_col).alias("_slice")).select(
        *partition_cols, "_range", F.coalesce(F.sum("_slice").over(before), F.lit(0)).alias("_offset"))
    return (rows.withColumn(out_col, F.sum(weight_col).over(within))
            .join(offsets, [*partition_cols, "_range"])
            .withColumn(out_col, F.col(out_col) + F.col("_offset"))
            .drop("_range", "_place", "_offset"))
