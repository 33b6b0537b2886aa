"""Ordered per-key scans that stay parallel when one key holds most rows.

A running aggregate per key (``sum(...) OVER (PARTITION BY key ORDER BY seq)``)
puts each key in one task, so a key holding a third of the rows becomes a third
of the job in one task.  The scans here cut the order column into ranges
("buckets") and work in two levels:

1. inside each (key, bucket) a window function gives the local running value;
2. per (key, bucket) one total row is aggregated (map-side combined), and a
   window over those totals (at most one row per bucket and key) gives the
   carry from all earlier buckets;
3. the carry is joined back on (key, bucket) and combined with the local value.
   Window and join both key on one ``struct(key, bucket)`` column, so the join
   reuses the window's partitioning and only the small carry side moves.

The ranges follow quantiles of the order column, so a few far-off values don't
leave all other rows in one range.  Totals of earlier rows, such as a stream's
earlier micro-batches, count as one more range in front (``before``).

Only associative aggregates work this way: sums, counts, minima, maxima and
"first row" values.  Struct-valued ``max``/``min`` give arg-max and arg-min
with explicit tie-breaks.  ``previous`` gives the preceding row of a key the
same way.  Inputs of every size take this plan.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_kf_bucket"
DEFAULT_BUCKET_ROWS = 1_000_000
#: Quantile ranges of any input, at least and at most.  Beyond that, each is cut into parts of equal width.
LEAST_RANGES, MOST_RANGES = 8, 64

Agg = tuple[str, "Column | str | None"]


def _col(c: Column | str | None) -> Column:
    if c is None:
        return F.lit(1)
    return F.col(c) if isinstance(c, str) else c


def _order_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp"))
    return F.col(name).cast("long")


def order_ranges(df: DataFrame, order: Sequence[str], bucket_rows: int = DEFAULT_BUCKET_ROWS) -> Column | None:
    """The number of the range that holds a row's first order column, of at most about ``bucket_rows`` rows each.

    One pass over the column finds its quantiles.  Several scans over the same
    rows can share the result.  None when no row has an order value.
    """
    num = _order_number(df, order[0])
    quantiles = F.percentile_approx(num, [k / MOST_RANGES for k in range(1, MOST_RANGES)], 1000)
    stats = df.agg(F.min(num).alias("lo"), F.max(num).alias("hi"), F.count(num).alias("n"), quantiles.alias("q")).first()
    if stats.lo is None:
        return None
    wanted = math.ceil(stats.n / bucket_rows)
    ranges = LEAST_RANGES if wanted <= LEAST_RANGES else MOST_RANGES
    parts = math.ceil(wanted / ranges)
    starts = sorted({stats.lo, *stats.q[MOST_RANGES // ranges - 1 :: MOST_RANGES // ranges]})
    ends = [*starts[1:], stats.hi]

    def number(first: int, last: int) -> Column:
        """A tree of comparisons over the ranges from ``first`` to ``last``."""
        if first < last:
            middle = (first + last + 1) // 2
            return F.when(num < starts[middle], number(first, middle - 1)).otherwise(number(middle, last))
        if parts == 1:
            return F.lit(first)
        # In doubles, as the distance of two 64-bit numbers can exceed 64 bits.
        width = max(1.0, (float(ends[first]) - float(starts[first])) / parts)
        part = F.floor((num.cast("double") - float(starts[first])) / width)
        return F.lit(first * parts) + F.greatest(F.lit(0), F.least(F.lit(parts - 1), part))

    return F.when(num.isNotNull(), number(0, len(starts) - 1)).cast("long")


def add_buckets(df: DataFrame, order: Sequence[str], bucket_rows: int, ranges: Column | None = None) -> DataFrame | None:
    """Adds the range of each row as a bucket column; None when no row has an order value."""
    if ranges is None:
        ranges = order_ranges(df, order, bucket_rows)
    return None if ranges is None else df.withColumn(BUCKET, ranges)


GROUP = "_kf_group"
LATER = "_kf_later"


def _group_col(keys: Sequence[str]) -> Column:
    """One struct of the keys and the bucket: equal structs compare null fields as
    equal, so partitioning and joining on it is null-safe and keeps one layout."""
    return F.struct(*[F.col(k) for k in keys], F.col(BUCKET))


def _join_carry(local: DataFrame, carry: DataFrame) -> DataFrame:
    """Joins the carry rows on the (keys, bucket) struct that also partitions the
    local window, so the large side is not shuffled again."""
    return local.join(carry, GROUP, "left")


def _local_expr(kind: str, value: Column, w) -> Column:
    if kind == "sum":
        return F.sum(value).over(w)
    if kind == "count":
        return F.count(value).over(w)
    if kind == "max":
        return F.max(value).over(w)
    if kind == "min":
        return F.min(value).over(w)
    if kind == "first":
        return F.first(F.struct(value.alias("v"))).over(w)
    raise ValueError(f"unknown running aggregate {kind!r}")


def _total_expr(kind: str, value: Column, order_struct: Column) -> Column:
    if kind == "sum":
        return F.sum(value)
    if kind == "count":
        return F.count(value)
    if kind == "max":
        return F.max(value)
    if kind == "min":
        return F.min(value)
    if kind == "first":
        return F.min_by(F.struct(value.alias("v")), order_struct)
    raise ValueError(kind)


def _merged_total(kind: str, total: Column) -> Column:
    """One total from those of several ranges."""
    if kind in ("sum", "count"):
        return F.sum(total)
    if kind == "max":
        return F.max(total)
    if kind == "min":
        return F.min(total)
    if kind == "first":
        return F.min_by(total, F.struct(LATER, BUCKET))
    raise ValueError(kind)


def _range_totals(bucketed: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Mapping[str, Agg], before: DataFrame | None) -> DataFrame:
    """One row per key and range with the total of each aggregate; rows of ``before`` come first."""
    order_struct = F.struct(*[F.col(o) for o in order])
    totals = bucketed.groupBy(*keys, BUCKET).agg(
        *[_total_expr(kind, _col(c), order_struct).alias(f"_kf_t_{name}") for name, (kind, c) in aggs.items()]
    ).withColumn(LATER, F.lit(True))
    if before is None:
        return totals
    earlier = before.select(
        *keys, F.lit(-1).cast("long").alias(BUCKET), *[F.col(name).alias(f"_kf_t_{name}") for name in aggs], F.lit(False).alias(LATER)
    )
    return earlier.unionByName(totals)


def totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], aggs: Mapping[str, Agg], before: DataFrame | None = None) -> DataFrame:
    """One row per key that a scan over later rows takes as ``before``."""
    ranged = _range_totals(df.withColumn(BUCKET, F.lit(0).cast("long")), keys, order, aggs, before)
    return ranged.groupBy(*keys).agg(*[_merged_total(kind, F.col(f"_kf_t_{name}")).alias(name) for name, (kind, _) in aggs.items()])


def _carry_expr(kind: str, total: Column, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(total).over(w)
    if kind == "max":
        return F.max(total).over(w)
    if kind == "min":
        return F.min(total).over(w)
    if kind == "first":
        return F.first(total).over(w)
    raise ValueError(kind)


def _combine(kind: str, local: Column, carry: Column | None) -> Column:
    if carry is None:
        if kind == "count":
            return F.coalesce(local, F.lit(0))
        if kind == "first":
            return local.getField("v")
        return local
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "max":
        return F.greatest(local, carry)
    if kind == "min":
        return F.least(local, carry)
    if kind == "first":
        return F.when(carry.isNotNull(), carry.getField("v")).otherwise(local.getField("v"))
    raise ValueError(kind)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggs: Mapping[str, Agg],
    *,
    exclusive: bool = False,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    ranges: Column | None = None,
    before: DataFrame | None = None,
) -> DataFrame:
    """Adds one column per entry of ``aggs``: its running value per key in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``count`` (non-null values; column None counts rows), ``max``, ``min`` or
    ``first`` (the value on the key's first row).  The value covers rows at or
    before the current one, or strictly before it with ``exclusive=True``.
    ``order`` must be unique within a key for the result to be deterministic.
    ``before`` holds the ``totals`` of earlier rows, which the values go on from.
    """
    keys = list(keys)
    order = list(order)
    upper = -1 if exclusive else Window.currentRow
    bucketed = add_buckets(df, order, bucket_rows, ranges)
    if bucketed is None and before is not None:
        bucketed = df.withColumn(BUCKET, F.lit(0).cast("long"))
    if bucketed is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
        return df.withColumns(
            {name: _combine(kind, _local_expr(kind, _col(c), w), None) for name, (kind, c) in aggs.items()}
        )

    bucketed = bucketed.withColumn(GROUP, _group_col(keys))
    w = Window.partitionBy(GROUP).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = bucketed.withColumns(
        {f"_kf_l_{name}": _local_expr(kind, _col(c), w) for name, (kind, c) in aggs.items()}
    )
    wc = Window.partitionBy(*keys).orderBy(LATER, BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = _range_totals(bucketed, keys, order, aggs, before).select(
        _group_col(keys).alias(GROUP),
        *[_carry_expr(kind, F.col(f"_kf_t_{name}"), wc).alias(f"_kf_c_{name}") for name, (kind, _) in aggs.items()],
    )
    joined = _join_carry(local, carry)
    joined = joined.withColumns(
        {name: _combine(kind, F.col(f"_kf_l_{name}"), F.col(f"_kf_c_{name}")) for name, (kind, _) in aggs.items()}
    )
    temp = [BUCKET, GROUP] + [f"_kf_{p}_{n}" for n in aggs for p in ("l", "c")]
    return joined.drop(*temp)


def previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Mapping[str, Column | str],
    *,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    ranges: Column | None = None,
) -> DataFrame:
    """Adds the values of the key's preceding row in ``order`` (NULL on its first row).

    Also adds ``has_prev`` (boolean), since a preceding value may itself be NULL.
    """
    keys = list(keys)
    order = list(order)
    payload = F.struct(*[_col(c).alias(n) for n, c in cols.items()])
    bucketed = add_buckets(df, order, bucket_rows, ranges)
    base = bucketed.withColumn(GROUP, _group_col(keys)) if bucketed is not None else df
    part = [GROUP] if bucketed is not None else keys
    w = Window.partitionBy(*part).orderBy(*order)
    local = base.withColumn("_kf_prev", F.lag(payload).over(w)).withColumn(
        "_kf_first", F.row_number().over(w) == 1
    )
    if bucketed is None:
        out = local.withColumn("has_prev", ~F.col("_kf_first"))
        for n in cols:
            out = out.withColumn(n, F.col("_kf_prev").getField(n))
        return out.drop("_kf_prev", "_kf_first")
    order_struct = F.struct(*[F.col(o) for o in order])
    last = base.groupBy(*keys, BUCKET).agg(F.max_by(payload, order_struct).alias("_kf_last"))
    wb = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = last.select(
        _group_col(keys).alias(GROUP), F.lag(F.struct(F.col("_kf_last").alias("p"))).over(wb).alias("_kf_carry")
    )
    joined = _join_carry(local, carry)
    prev = F.when(~F.col("_kf_first"), F.col("_kf_prev")).otherwise(F.col("_kf_carry").getField("p"))
    out = joined.withColumn("_kf_p", prev).withColumn(
        "has_prev", ~F.col("_kf_first") | F.col("_kf_carry").isNotNull()
    )
    for n in cols:
        out = out.withColumn(n, F.col("_kf_p").getField(n))
    return out.drop("_kf_prev", "_kf_first", "_kf_carry", "_kf_p", BUCKET, GROUP)
