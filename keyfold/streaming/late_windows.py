"""Restartable event-time sliding counts with allowed lateness on a stream.

Each micro-batch of keyed events (cut along the arrival order) is processed by
the batch formulas of :mod:`keyfold.operators.event_time`, starting from state
carried over from the previous batch:

* the greatest event time seen so far, where this batch's watermark starts;
* the open windows: per (key, window) the on-time and late pair counts and
  whether the main firing has happened.  A window leaves the state once the
  watermark passes ``end - 1 + lateness``; by then it has fired.

Each batch writes its firings, its side output and the new state under its number,
so a repeated batch changes nothing.  ``flush`` fires the windows still pending when
the input has ended, with a NULL watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators import event_time as et
from keyfold.streaming.batches import Carried, computed_once, run_batches

WINDOW_STATE = "key string, window_start_ms bigint, window_end_ms bigint, on_n bigint, late_n bigint, fired boolean"
FIRINGS = "key string, window_start_ms bigint, window_end_ms bigint, count bigint, watermark_ms bigint"
SIDE = "line_seq bigint, key string, ts_ms bigint"


class LateWindowJob:
    def __init__(self, spark: SparkSession, root: str, delay_ms: int = 2_001, size_ms: int = 10_000,
                 slide_ms: int = 5_000, lateness_ms: int = 2_000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.delay_ms, self.size_ms, self.slide_ms, self.lateness_ms = delay_ms, size_ms, slide_ms, lateness_ms
        self.windows, self.greatest = Carried(spark, f"{self.root}/windows"), Carried(spark, f"{self.root}/greatest")

    def process(self, events: DataFrame, number: int) -> None:
        """One micro-batch of events ``(line_seq, key, ts)``."""
        greatest = self.greatest.before(number)
        prior_max = None if greatest is None else greatest.first().max_ms
        windows = self.windows.before(number)
        if windows is None:
            windows = self.spark.createDataFrame([], WINDOW_STATE)
        with computed_once(events) as events:
            pairs = et.classified_pairs(
                events, ["line_seq"], F.unix_millis("ts"), self.delay_ms, self.size_ms, self.slide_ms,
                self.lateness_ms, prior_max_ms=prior_max,
            ).persist()
            try:
                self._write(pairs, windows, prior_max, number)
            finally:
                pairs.unpersist()

    def _write(self, pairs: DataFrame, windows: DataFrame, prior_max, number: int) -> None:
        wkeys = ["key", "window_start_ms", "window_end_ms"]
        batch_max = pairs.agg(F.max("_t").alias("m")).first().m
        seen = [v for v in (prior_max, batch_max) if v is not None]
        new_max = max(seen) if seen else None
        counts = pairs.groupBy(*wkeys).agg(
            F.sum(F.when(F.col("status") == et.ON_TIME, 1).otherwise(0)).alias("b_on"),
            F.sum(F.when(F.col("status") == et.LATE, 1).otherwise(0)).alias("b_late"),
        )
        merged = windows.join(counts, wkeys, "full_outer").select(
            *wkeys,
            (F.coalesce("on_n", F.lit(0)) + F.coalesce("b_on", F.lit(0))).alias("on_n"),
            F.coalesce("late_n", F.lit(0)).alias("prev_late"),
            F.coalesce("b_late", F.lit(0)).alias("b_late"),
            F.coalesce("fired", F.lit(False)).alias("fired"),
        ).persist()
        marks = pairs.select(F.col("w_after_ms").alias("_v")).where(F.col("_v").isNotNull()).distinct()
        pending = merged.where(~F.col("fired") & (F.col("on_n") > 0))
        try:
            with computed_once(marks) as marks, computed_once(pending.select("window_end_ms").distinct()) as ends:
                fires = et.first_marks_at_or_above(marks, ends)
                self._write_outputs(pairs, merged, pending, fires, new_max, number)
        finally:
            merged.unpersist()

    def _write_outputs(self, pairs: DataFrame, merged: DataFrame, pending: DataFrame, fires: DataFrame, new_max, number: int) -> None:
        wkeys = ["key", "window_start_ms", "window_end_ms"]
        main = pending.join(fires, "window_end_ms").where(F.col("fire_wm_ms").isNotNull()).select(
            *wkeys, F.col("on_n").alias("count"), F.col("fire_wm_ms").alias("watermark_ms")
        ).persist()
        late = pairs.where(F.col("status") == et.LATE).withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*wkeys).orderBy("line_seq"))
        )
        late_fires = late.join(merged.select(*wkeys, "on_n", "prev_late"), wkeys).select(
            *wkeys, (F.col("on_n") + F.col("prev_late") + F.col("_rank")).alias("count"),
            F.col("wm_ms").alias("watermark_ms"),
        )
        main.unionByName(late_fires).write.mode("overwrite").parquet(f"{self.root}/firings/batch={number}")
        et.side_output(pairs, ["key"], ["line_seq"], self.lateness_ms).select(
            "line_seq", "key", F.col("_t").alias("ts_ms")
        ).write.mode("overwrite").parquet(f"{self.root}/side/batch={number}")
        fired_now = main.select(*wkeys, F.lit(True).alias("_now"))
        wm_end = None if new_max is None else new_max - self.delay_ms
        keep = merged.join(fired_now, wkeys, "left").select(
            *wkeys, "on_n", (F.col("prev_late") + F.col("b_late")).alias("late_n"),
            (F.col("fired") | F.coalesce(F.col("_now"), F.lit(False))).alias("fired"),
        )
        if wm_end is not None:
            keep = keep.where(F.col("window_end_ms") - 1 + self.lateness_ms > F.lit(wm_end))
        self.windows.keep(number, keep)
        main.unpersist()
        self.greatest.keep(number, self.spark.createDataFrame([(new_max,)], "max_ms bigint"))

    def flush(self, last: int) -> None:
        """Fires every window still pending after batch ``last``, the final one, with a NULL watermark."""
        pending = self.windows.before(last + 1).where(~F.col("fired") & (F.col("on_n") > 0))
        pending.select(
            "key", "window_start_ms", "window_end_ms", F.col("on_n").alias("count"),
            F.lit(None).cast("bigint").alias("watermark_ms"),
        ).write.mode("overwrite").parquet(f"{self.root}/final")

    def firings(self) -> DataFrame:
        fired = self.spark.read.schema(FIRINGS).parquet(f"{self.root}/firings").drop("batch")
        return fired.unionByName(self.spark.read.schema(FIRINGS).parquet(f"{self.root}/final"))

    def side_output(self) -> DataFrame:
        return self.spark.read.schema(SIDE).parquet(f"{self.root}/side").drop("batch")


def run_late_window_stream(feed_stream: DataFrame, job: LateWindowJob, checkpoint: str) -> int:
    """Runs the job over the available feed lines (``line_seq, value``) and returns its last batch number.

    Unparsable lines are set aside under the batch number, with the reason.
    """
    numbers = []

    def batch(df: DataFrame, number: int) -> None:
        parsed = et.parse_keyed_times(df)
        parsed.where(F.col("reason").isNotNull()).select("line_seq", "value", "reason").write.mode("overwrite").parquet(
            f"{job.root}/quarantine/batch={number}"
        )
        job.process(parsed.where(F.col("reason").isNull()).select("line_seq", "key", "ts"), number)
        numbers.append(number)

    run_batches(feed_stream, batch, checkpoint)
    return numbers[-1]
