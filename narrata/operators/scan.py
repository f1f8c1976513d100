"""Ordered running aggregates without one giant window partition.

A plain ``Window.partitionBy(file).orderBy(pos)`` puts every row of a file in
one task; a file can hold a third of all rows, and a global numbering would put
*all* rows in one task. ``exclusive_scan`` computes the same running value in
levels: rows are cut into buckets of ``fanout`` consecutive order values, a
window runs inside each bucket (at most ``fanout`` rows per window partition),
and the bucket totals are scanned recursively, ``fanout`` times fewer rows per
level. The bucket offsets are joined back; AQE broadcasts them when small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from narrata.session import reliable_checkpoint

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def levels_needed(rows: int, fanout: int) -> int:
    """Fewest bucket levels that keep every window partition within ``fanout``
    rows for an input of ``rows`` rows (0 when ``rows <= fanout``)."""
    depth, capacity = 0, fanout
    while capacity < rows:
        depth += 1
        capacity *= fanout
    return depth


def _combine(agg: str, inner: Column, outer: Column) -> Column:
    if agg == "sum":
        return F.coalesce(inner, F.lit(0)) + F.coalesce(outer, F.lit(0))
    if agg == "min":
        return F.least(inner, outer)
    return F.greatest(inner, outer)


def exclusive_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    agg: str = "sum",
    following: bool = False,
    fanout: int = 1024,
    depth: int = 2,
) -> DataFrame:
    """Add ``out`` = ``agg(value)`` over rows with equal ``keys`` that come
    strictly before (``following=False``) or strictly after (``True``) each row
    in ``order``.

    ``order`` lists ordering columns; the last must be an integral column whose
    values are unique within ``keys`` + the other ordering columns. Rows with no
    predecessor get 0 for ``sum`` and NULL for ``min``/``max``. ``depth`` is the
    number of bucketing levels above the final window; the final window holds
    about ``rows / fanout**depth`` rows per ``keys`` group.
    """
    keys = list(keys)
    order = list(order)
    fn = _AGGS[agg]
    outer_order, last = order[:-1], order[-1]
    if following:
        frame_lo, frame_hi = 1, Window.unboundedFollowing
    else:
        frame_lo, frame_hi = Window.unboundedPreceding, -1

    if depth <= 0:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(frame_lo, frame_hi)
        res = fn(F.col(value)).over(w)
        if agg == "sum":
            res = F.coalesce(res, F.lit(0))
        return df.withColumn(out, res.cast("long") if agg == "sum" else res)

    bucket = f"__{out}_bucket{depth}"
    inner = f"__{out}_inner{depth}"
    outer = f"__{out}_outer{depth}"
    total = f"__{out}_total{depth}"
    group = keys + outer_order + [bucket]

    with_bucket = df.withColumn(bucket, F.expr(f"`{last}` div {int(fanout)}"))
    w = Window.partitionBy(*group).orderBy(last).rowsBetween(frame_lo, frame_hi)
    within = with_bucket.withColumn(inner, fn(F.col(value)).over(w))

    totals = with_bucket.groupBy(*group).agg(fn(F.col(value)).alias(total))
    totals = exclusive_scan(
        totals, keys, outer_order + [bucket], total, outer, agg, following, fanout, depth - 1
    ).select(*group, outer)

    joined = within.join(totals, on=group, how="left")
    res = _combine(agg, F.col(inner), F.col(outer))
    if agg == "sum":
        res = res.cast("long")
    return joined.withColumn(out, res).drop(bucket, inner, outer)


def ordered_index(
    df: DataFrame, order: str, out: str, rows_per_partition: int = 1 << 17, rows: int | None = None
) -> DataFrame:
    """Add ``out``: the zero-based position of each row in ``order`` order.

    ``order`` values must be unique. The rows are range-partitioned and sorted
    (a distributed sort), checkpointed so the partitioning is fixed, and each
    row's position is its partition's offset -- from a table with one row per
    partition -- plus its index inside the partition. ``rows`` is the row
    count when the caller knows it.
    """
    n = df.count() if rows is None else rows
    parts = max(1, -(-n // rows_per_partition))
    ranged = df.repartitionByRange(parts, order).sortWithinPartitions(order)
    tagged = reliable_checkpoint(
        ranged.select("*", F.spark_partition_id().alias("__pid"), F.monotonically_increasing_id().alias("__mid"))
    )
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__base"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__base", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    # One row per partition of the sort: a bound set by rows_per_partition.
    return tagged.join(F.broadcast(offsets), "__pid").select(
        *df.columns, (F.col("__offset") + F.col("__mid") - F.col("__base")).cast("long").alias(out)
    )
