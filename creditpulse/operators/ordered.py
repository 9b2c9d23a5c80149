"""Running totals in a global order, computed without a single-task window.

``Window.partitionBy(g).orderBy(x)`` puts every row of a group in one task:
a feature with a billion distinct values, or a label with half the rows,
would be sorted by one core. This module computes the same running totals
as a distributed segmented scan:

1. range-partition the rows on ``(group, order)`` so each partition holds a
   contiguous slice of the global order, sort within partitions and tag rows
   with ``monotonically_increasing_id`` (partition index in the upper bits);
2. checkpoint the tagged rows to the shared checkpoint folder, which fixes
   the partition boundaries and ids even if executors are lost later;
3. running totals inside each slice come from a window over
   ``(group, slice)``, whose size is bounded by the slice;
4. per-slice totals (one row per group and slice) give each slice's offset,
   which is joined back.

The only data that crosses slices is the small slice-total table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditpulse.functions.columns import col
from creditpulse.session import checkpoint_dir, materialize

_SEQ = "_seq"
_SLICE = "_slice"


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   sum_cols: list[str], next_of: str | None = None,
                   num_slices: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of ``c`` in order within the
    group) for every ``c`` in ``sum_cols`` and, with ``next_of``, the value
    of that column in the next row of the group as ``next_<next_of>``.

    ``group_cols + order_cols`` should identify rows uniquely (ties are
    otherwise ordered arbitrarily, which changes only where in a tie a
    running total is cut). Group columns must not be null.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [col(c) for c in group_cols + order_cols]
    tagged = materialize(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn(_SEQ, F.monotonically_increasing_id()))
    tagged = tagged.withColumn(_SLICE, F.shiftright(F.col(_SEQ), 33))

    local_w = Window.partitionBy(*[col(c) for c in group_cols], F.col(_SLICE)).orderBy(_SEQ)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_cols = [F.sum(col(c)).over(upto).alias(f"_loc_{c}") for c in sum_cols]
    if next_of:
        local_cols.append(F.lead(col(next_of)).over(local_w).alias("_loc_next"))
    local = tagged.select("*", *local_cols)

    slice_aggs = [F.sum(col(c)).alias(f"_tot_{c}") for c in sum_cols]
    if next_of:
        slice_aggs.append(F.min_by(col(next_of), F.col(_SEQ)).alias("_first"))
    slices = tagged.groupBy(*[col(c) for c in group_cols], F.col(_SLICE)).agg(*slice_aggs)
    slice_w = Window.partitionBy(*[col(c) for c in group_cols]).orderBy(_SLICE)
    before = slice_w.rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sum_cols]
    if next_of:
        offset_cols.append(F.lead("_first").over(slice_w).alias("_next_slice"))
    offsets = slices.select(*[col(c) for c in group_cols], F.col(_SLICE), *offset_cols)

    joined = local.join(offsets, group_cols + [_SLICE])
    out_cols = [col(c) for c in df.columns]
    out_cols += [(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in sum_cols]
    if next_of:
        out_cols.append(F.coalesce(F.col("_loc_next"), F.col("_next_slice")).alias(f"next_{next_of}"))
    return joined.select(*out_cols)


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                name: str = "rank", num_slices: int | None = None) -> DataFrame:
    """0-based position of each row within its group in ``order_cols`` order."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], num_slices=num_slices)
    return ranked.withColumn(name, F.col("cum__one") - 1).drop("_one", "cum__one")
