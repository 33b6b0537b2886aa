"""Event time: watermarks, sliding windows with allowed lateness, firings, late data.

Rules (times in integer milliseconds, ``i`` is a record's position in arrival
order across all keys):

* ``wm(i)`` is the greatest time of records *before* ``i`` minus the delay
  (NULL before any); it never falls.  After record ``i`` it is
  ``W(i) = max(wm(i), t_i - delay)``.
* For a window ``[s, e)`` and lateness ``G`` the pair (record, window) is
  ``dropped`` when ``e - 1 + G <= wm(i)``, ``late`` when ``e - 1 <= wm(i)`` and
  ``on_time`` otherwise (also when ``wm(i)`` is NULL).
* A window with an on-time pair fires once, at the first record ``j`` with
  ``W(j) >= e - 1``, counting its on-time pairs; its reported watermark is
  ``W(j)``.  A window the watermark never reaches fires at input end with a
  NULL watermark.  Each late pair fires the window again with the count of
  every pair accepted so far.
* A record goes to the side output when all its pairs are dropped and
  ``t + G <= wm(i)``.

Late pairs of one window are ranked with a plain window per (key, window):
a window only accepts late pairs while the watermark is inside its lateness,
so those groups stay small whatever the key.

``wm`` is a prefix maximum over all keys in arrival order, computed with the
skew-safe ordered scan.  The firing watermark of a window end ``e`` is the
smallest watermark value at or above ``e - 1`` (the watermark only rises, so
the first record to reach ``e - 1`` carries exactly that value); it is found by
one more ordered scan over the distinct watermark values and window ends, so
no work depends on how far the watermark jumps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.text import split_tokens
from keyfold.functions.timeparse import parse_utc
from keyfold.operators.scan import DEFAULT_BUCKET_ROWS, running

ON_TIME = "on_time"
LATE = "late"
DROPPED = "dropped"


def parse_keyed_times(lines: DataFrame, seq: str = "line_seq", text: str = "value") -> DataFrame:
    """Adds ``key``, ``ts`` and ``reason`` (NULL when valid) for ``key,time`` lines.

    The line is split on commas under the split rule; token 0 is the key kept
    exactly, token 1 must parse wholly as ``yyyy-MM-dd HH:mm:ss.SSS`` in UTC;
    later tokens are ignored.  Split and parse each run once per line, in
    one-row generators, so the validity filter downstream does not repeat them.
    """
    toks = lines.select("*", F.inline(F.array(F.struct(split_tokens(F.col(text), ",").alias("_tok")))))
    parsed = toks.select(
        "*", F.inline(F.array(F.struct(F.when(F.size("_tok") >= 2, parse_utc(F.get(F.col("_tok"), 1))).alias("_ts"))))
    )
    reason = (
        F.when(F.col(text).isNull(), F.lit("null line"))
        .when(F.size("_tok") < 2, F.lit("fewer than two fields"))
        .when(F.col("_ts").isNull(), F.lit("unparsable time"))
    )
    return parsed.select(
        "*",
        F.when(reason.isNull(), F.get(F.col("_tok"), 0)).alias("key"),
        F.when(reason.isNull(), F.col("_ts")).alias("ts"),
        reason.alias("reason"),
    ).drop("_tok", "_ts")


def watermark(
    events: DataFrame,
    order: Sequence[str],
    time_ms: Column,
    delay_ms: int,
    *,
    inclusive: bool = False,
    out: str = "wm_ms",
    floor_ms: int | None = None,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Adds the watermark in ms: greatest time before (or up to) each record minus ``delay_ms``.

    ``floor_ms`` clamps the greatest time from below before the delay is taken.
    """
    res = running(
        events.withColumn("_t_ms", time_ms),
        [],
        order,
        {"_max_ms": ("max", F.col("_t_ms"))},
        exclusive=not inclusive,
        bucket_rows=bucket_rows,
    )
    top = F.col("_max_ms") if floor_ms is None else F.greatest(F.col("_max_ms"), F.lit(floor_ms))
    return res.withColumn(out, top - F.lit(delay_ms)).drop("_max_ms", "_t_ms")


def sliding_pairs(events: DataFrame, time_ms: Column, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per (record, window): adds ``window_start_ms`` and ``window_end_ms``.

    Windows are ``[s, s + size)`` with ``s`` a multiple of ``slide``.
    """
    per = size_ms // slide_ms
    base = F.floor(time_ms / F.lit(slide_ms)) * F.lit(slide_ms)
    starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda k: (base - k * F.lit(slide_ms)).cast("bigint"))
    return events.withColumn("window_start_ms", F.explode(starts)).withColumn(
        "window_end_ms", F.col("window_start_ms") + F.lit(size_ms)
    )


def pair_status(wm_ms: Column, end_ms: Column, lateness_ms: int) -> Column:
    last = end_ms - F.lit(1)
    return (
        F.when(wm_ms.isNull(), F.lit(ON_TIME))
        .when(last + F.lit(lateness_ms) <= wm_ms, F.lit(DROPPED))
        .when(last <= wm_ms, F.lit(LATE))
        .otherwise(F.lit(ON_TIME))
    )


def classified_pairs(
    events: DataFrame,
    order: Sequence[str],
    time_ms: Column,
    delay_ms: int,
    size_ms: int,
    slide_ms: int,
    lateness_ms: int,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    prior_max_ms: int | None = None,
) -> DataFrame:
    """Events with ``wm_ms`` (before each record), ``w_after_ms`` and one row per window with ``status``.

    ``prior_max_ms`` is the greatest time of records before these (a stream's
    earlier micro-batches), which the watermark starts from.
    """
    with_wm = watermark(events, order, time_ms, delay_ms, bucket_rows=bucket_rows)
    if prior_max_ms is not None:
        with_wm = with_wm.withColumn("wm_ms", F.greatest(F.col("wm_ms"), F.lit(prior_max_ms - delay_ms)))
    with_wm = with_wm.withColumn("_t", time_ms).withColumns(
        {
            "w_after_ms": F.greatest(F.col("wm_ms"), F.col("_t") - F.lit(delay_ms)),
            "_last_end_ms": (F.floor(F.col("_t") / F.lit(slide_ms)) * F.lit(slide_ms) + F.lit(size_ms)).cast("bigint"),
        }
    )
    pairs = sliding_pairs(with_wm, F.col("_t"), size_ms, slide_ms)
    return pairs.withColumn("status", pair_status(F.col("wm_ms"), F.col("window_end_ms"), lateness_ms))


def side_output(pairs: DataFrame, keys: Sequence[str], order: Sequence[str], lateness_ms: int) -> DataFrame:
    """Records dropped from every window they fall in and older than ``wm - lateness``.

    A record's latest-ending window is the last one to be dropped, so "dropped
    from every window" is a test on that one pair: no grouping of a record's
    pairs, and no shuffle.
    """
    last = F.col("_last_end_ms")
    return pairs.where(
        (F.col("window_end_ms") == last)
        & F.col("wm_ms").isNotNull()
        & (last - F.lit(1) + F.lit(lateness_ms) <= F.col("wm_ms"))
        & (F.col("_t") + F.lit(lateness_ms) <= F.col("wm_ms"))
    ).select(*order, *keys, "_t", "wm_ms")


def first_marks_at_or_above(marks: DataFrame, ends: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``window_end_ms -> fire_wm_ms``: the smallest mark ``_v`` at or above ``end - 1``.

    ``marks`` has watermark values in ``_v`` (repeats are harmless); ``ends``
    has distinct ``window_end_ms``.  Both are merged in descending order and a
    running minimum of the marks seen so far answers every end at once; NULL
    when no mark reaches it.
    """
    merged = marks.select((-F.col("_v")).alias("_ord"), F.lit(0).alias("_typ"), F.col("_v").alias("_mark"),
                          F.lit(None).cast("bigint").alias("window_end_ms")).unionByName(
        ends.select((-(F.col("window_end_ms") - 1)).alias("_ord"), F.lit(1).alias("_typ"),
                    F.lit(None).cast("bigint").alias("_mark"), "window_end_ms")
    )
    scanned = running(merged, [], ["_ord", "_typ"], {"fire_wm_ms": ("min", F.col("_mark"))}, bucket_rows=bucket_rows)
    return scanned.where(F.col("_typ") == 1).select("window_end_ms", "fire_wm_ms")


def firing_watermarks(pairs: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """``window_end_ms -> fire_wm_ms``: the watermark when each window end is first reached."""
    marks = pairs.select(F.col("w_after_ms").alias("_v")).where(F.col("_v").isNotNull()).distinct()
    ends = pairs.select("window_end_ms").distinct()
    return first_marks_at_or_above(marks, ends, bucket_rows)


def window_firings(
    pairs: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """One row per firing: ``keys, window_start_ms, window_end_ms, count, watermark_ms``."""
    wkeys = [*keys, "window_start_ms", "window_end_ms"]
    on_time = pairs.where(F.col("status") == ON_TIME).groupBy(*wkeys).agg(F.count(F.lit(1)).alias("_on"))
    fires = firing_watermarks(pairs, bucket_rows)
    main = on_time.join(fires, "window_end_ms", "left").select(
        *wkeys, F.col("_on").alias("count"), F.col("fire_wm_ms").alias("watermark_ms")
    )
    late = pairs.where(F.col("status") == LATE)
    late_ranked = late.withColumn("_rank", F.row_number().over(Window.partitionBy(*wkeys).orderBy(*order)))
    late_fires = (
        late_ranked.join(on_time, wkeys, "left")
        .select(
            *wkeys,
            (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_rank")).alias("count"),
            F.col("wm_ms").alias("watermark_ms"),
        )
    )
    return main.unionByName(late_fires)


def final_counts(pairs: DataFrame, keys: Sequence[str], accepted: Sequence[str]) -> DataFrame:
    """Count of accepted pairs per key and window (the window's last firing)."""
    return (
        pairs.where(F.col("status").isin(*accepted))
        .groupBy(*keys, "window_start_ms", "window_end_ms")
        .agg(F.count(F.lit(1)).alias("count"))
    )
