"""Keyed windows: time windows, sessions and count windows.

Time windows group by Spark's ``window`` struct, with partial aggregation, so
a hot key costs one partial row per task and window.  Sessions and count
windows need each row's position in its key's order; that comes from the
skew-safe scans, after which every window is again a plain grouped aggregate
over small groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.grouped import apply_sorted_groups
from keyfold.operators.scan import DEFAULT_BUCKET_ROWS, order_ranges, previous, running


def cents(amount: Column) -> Column:
    """Amount in whole cents, rounded to nearest."""
    return F.round(amount * 100).cast("bigint")


def time_windows(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    size: str,
    slide: str | None = None,
    offset: str = "0 seconds",
) -> DataFrame:
    """Adds ``window_start, window_end`` and repeats each row once per window it falls in.

    Windows are ``[start, start + size)`` with starts at multiples of ``slide``
    (default: ``size``, so disjoint) shifted by ``offset`` since the epoch.
    """
    w = F.window(F.col(ts), size, slide or size, offset)
    return df.withColumn("_w", w).withColumns(
        {"window_start": F.col("_w.start"), "window_end": F.col("_w.end")}
    ).drop("_w")


def windowed_totals(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    amount: str,
    size: str,
    slide: str | None = None,
    offset: str = "0 seconds",
) -> DataFrame:
    """Row count and whole-cent total per key and non-empty time window."""
    rows = time_windows(df.where(F.col(ts).isNotNull()), keys, ts, size, slide, offset)
    return rows.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(cents(F.col(amount))).alias("amount_cents")
    )


def sessions(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tie: Sequence[str],
    gap_micros: int,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Adds ``session_start`` to each row with a non-null time.

    ``gap_micros`` is in microseconds for a timestamp column and in the column's
    own unit for a numeric one.

    Rows of a key sorted by ``ts`` (then ``tie``) share a session while
    consecutive times are at most ``gap`` apart; a gap of exactly ``gap`` still
    merges.  The session's end is its last time plus the gap.
    """
    timed = df.where(F.col(ts).isNotNull())
    order = [ts, *tie]
    ranges = order_ranges(timed, order, bucket_rows)
    with_prev = previous(timed, keys, order, {"_prev_ts": F.col(ts)}, ranges=ranges)
    is_time = isinstance(timed.schema[ts].dataType, (T.TimestampType, T.TimestampNTZType))

    def num(c: str) -> Column:
        return F.unix_micros(F.col(c)) if is_time else F.col(c)

    starts = with_prev.withColumn(
        "_start",
        # A distance beyond 64 bits is NULL and no session spans it.
        F.when(~F.col("has_prev") | F.coalesce(F.try_subtract(num(ts), num("_prev_ts")) > gap_micros, F.lit(True)), F.col(ts)),
    ).drop("has_prev", "_prev_ts")
    return running(starts, keys, order, {"session_start": ("max", F.col("_start"))}, ranges=ranges).drop(
        "_start"
    )


def session_totals(
    df: DataFrame, keys: Sequence[str], ts: str, tie: Sequence[str], amount: str, gap_seconds: float,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """One row per session: bounds, row count and whole-cent total."""
    gap = int(round(gap_seconds * 1_000_000))
    s = sessions(df, keys, ts, tie, gap, bucket_rows)
    return s.groupBy(*keys, "session_start").agg(
        F.max(ts).alias("_last"), F.count(F.lit(1)).alias("cnt"), F.sum(cents(F.col(amount))).alias("amount_cents")
    ).select(
        *keys,
        "session_start",
        F.timestamp_micros(F.unix_micros(F.col("_last")) + F.lit(gap)).alias("session_end"),
        "cnt",
        "amount_cents",
    )


def positions(df: DataFrame, keys: Sequence[str], seq: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Adds ``n``, the 1-based position of each row in its key's ``seq`` order."""
    return running(df, keys, [seq], {"n": ("count", None)}, bucket_rows=bucket_rows)


def count_windows(
    df: DataFrame, keys: Sequence[str], seq: str, value: str, size: int,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """One row per full run of ``size`` consecutive rows of a key; the tail never fires."""
    return full_windows(positions(df, keys, seq, bucket_rows), keys, seq, value, size)


def full_windows(placed: DataFrame, keys: Sequence[str], seq: str, value: str, size: int) -> DataFrame:
    """The full runs of ``size`` rows among rows with their position ``n`` in the key."""
    pos = placed.withColumn("window_index", F.floor((F.col("n") - 1) / size).cast("bigint"))
    return (
        pos.groupBy(*keys, "window_index")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(seq).alias("first_seq"),
            F.max(seq).alias("last_seq"),
            F.sum(F.col(value).cast("bigint")).alias("weight_sum"),
        )
        .where(F.col("_rows") == size)
        .drop("_rows")
    )


def sliding_count_windows(
    df: DataFrame, keys: Sequence[str], seq: str, value: str, size: int, slide: int,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Firings at every ``slide``-th row of a key over its last ``size`` rows."""
    return sliding_firings(positions(df, keys, seq, bucket_rows), keys, seq, value, size, slide)


def sliding_firings(placed: DataFrame, keys: Sequence[str], seq: str, value: str, size: int, slide: int) -> DataFrame:
    """Sliding count windows of rows with their position ``n`` in the key.

    Each row is sent to the (at most ceil(size/slide)) firings that cover it and
    the firings are summed by a grouped aggregate; a firing exists only when
    its own last row exists.
    """
    first_fire = F.ceil(F.col("n") / slide) * slide
    last_fire = F.floor((F.col("n") + size - 1) / slide) * slide
    fires = F.when(
        first_fire <= last_fire, F.sequence(first_fire.cast("bigint"), last_fire.cast("bigint"), F.lit(slide).cast("bigint"))
    ).otherwise(F.array().cast("array<bigint>"))
    spread = placed.withColumn("fire_n", F.explode(fires))
    return (
        spread.groupBy(*keys, F.col("fire_n").alias("n"))
        .agg(
            F.max(F.when(F.col("n") == F.col("fire_n"), F.col(seq))).alias("last_seq"),
            F.sum(F.col(value).cast("bigint")).alias("weight_sum"),
        )
        .where(F.col("last_seq").isNotNull())
    )


def count_window_apply(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    size: int,
    fn: Callable[[tuple, int, pd.DataFrame], Iterable[tuple]],
    schema: str,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Calls ``fn(key, window_index, rows)`` on every full count window of a key.

    ``fn`` returns zero or more output rows as tuples in ``schema`` order.

    Groups hold exactly ``size`` rows, so no group can grow with the data.
    """
    pos = positions(df, keys, seq, bucket_rows).withColumn(
        "window_index", F.floor((F.col("n") - 1) / size).cast("bigint")
    )
    full = pos.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys, "window_index"))).where(
        F.col("_rows") == size
    ).drop("_rows")
    n_keys = len(keys)

    def apply(group: tuple, rows: pd.DataFrame) -> Iterable[tuple]:
        return fn(group[:n_keys], int(group[n_keys]), rows)

    return apply_sorted_groups(full, [*keys, "window_index"], [seq], apply, schema)


def window_apply(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    fn: Callable[[tuple, pd.Timestamp, pd.Timestamp, pd.DataFrame], Iterable[tuple]],
    schema: str,
    size: str,
    slide: str | None = None,
    offset: str = "0 seconds",
) -> DataFrame:
    """Calls ``fn(key, start, end, rows)`` once per key and non-empty time window.

    ``fn`` returns zero or more output rows as tuples in ``schema`` order.
    """
    rows = time_windows(df.where(F.col(ts).isNotNull()), keys, ts, size, slide, offset)
    n_keys = len(keys)

    def apply(group: tuple, pdf: pd.DataFrame) -> Iterable[tuple]:
        return fn(group[:n_keys], group[n_keys], group[n_keys + 1], pdf)

    return apply_sorted_groups(rows, [*keys, "window_start", "window_end"], [ts], apply, schema)
