"""The event-time DataFrame operators against a record-by-record model on random disordered input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from keyfold.operators import event_time as et

SIZE, SLIDE, DELAY = 10_000, 5_000, 2_001


def model(events, lateness):
    """Processes (seq, key, t_ms) one at a time, advancing the watermark after each."""
    max_t = None
    windows: dict = {}
    firings, side = [], []
    for seq, key, t in events:
        wm = None if max_t is None else max_t - DELAY
        all_dropped = True
        base = (t // SLIDE) * SLIDE
        for k in range(SIZE // SLIDE):
            s = base - k * SLIDE
            e = s + SIZE
            if wm is not None and e - 1 + lateness <= wm:
                continue
            all_dropped = False
            w = windows.setdefault((key, s), {"acc": 0, "on": 0, "fired": False})
            w["acc"] += 1
            if wm is not None and e - 1 <= wm:
                firings.append((key, s, w["acc"], wm))
            else:
                w["on"] += 1
        if all_dropped and wm is not None and t + lateness <= wm:
            side.append(seq)
        max_t = t if max_t is None else max(max_t, t)
        new_wm = max_t - DELAY
        for (k, s), w in windows.items():
            if not w["fired"] and w["on"] > 0 and s + SIZE - 1 <= new_wm:
                firings.append((k, s, w["acc"], new_wm))
                w["fired"] = True
    for (k, s), w in windows.items():
        if not w["fired"] and w["on"] > 0:
            firings.append((k, s, w["acc"], None))
    return sorted(firings, key=repr), sorted(side)


def random_events(seed: int, n: int = 80):
    rng = random.Random(seed)
    t = 1_000_000
    out = []
    for seq in range(1, n + 1):
        t += rng.choice([0, 300, 1_000, 2_500, 7_000])
        back = rng.choice([0, 0, 0, 800, 2_500, 6_000, 14_000])
        out.append((seq, rng.choice(["a", "b", "c", ""]), t - back))
    return out


@pytest.mark.parametrize("seed,lateness,bucket_rows", [(1, 2_000, 1_000_000), (2, 2_000, 7), (3, 0, 1_000_000),
                                                        (4, 0, 5), (5, 4_000, 11)])
def test_firings_and_side_output_match_the_model(spark, seed, lateness, bucket_rows):
    events = random_events(seed)
    df = spark.createDataFrame(events, "line_seq long, key string, t long")
    pairs = et.classified_pairs(df, ["line_seq"], F.col("t"), DELAY, SIZE, SLIDE, lateness, bucket_rows)
    got = sorted(
        ((r.key, r.window_start_ms, r["count"], r.watermark_ms)
         for r in et.window_firings(pairs, ["key"], ["line_seq"], bucket_rows).collect()),
        key=repr,
    )
    side = sorted(r.line_seq for r in et.side_output(pairs, ["key"], ["line_seq"], lateness).collect())
    exp_firings, exp_side = model(events, lateness)
    assert got == exp_firings
    assert side == exp_side


@pytest.mark.parametrize("seed,cuts", [(6, [20, 45, 70]), (7, [1, 2, 79])])
def test_restartable_job_matches_the_model_for_any_cut(spark, seed, cuts):
    import tempfile

    from keyfold.streaming.late_windows import LateWindowJob

    events = random_events(seed)
    job = LateWindowJob(spark, tempfile.mkdtemp(prefix="keyfold-late-"), DELAY, SIZE, SLIDE, 2_000)
    bounds = [0, *cuts, len(events)]
    for b, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = spark.createDataFrame(events[lo:hi], "line_seq long, key string, t long").select(
            "line_seq", "key", F.timestamp_millis("t").alias("ts")
        )
        job.process(part, b)
        job.process(part, b)
    job.flush(b)
    got = sorted(((r.key, r.window_start_ms, r["count"], r.watermark_ms) for r in job.firings().collect()), key=repr)
    exp_firings, exp_side = model(events, 2_000)
    assert got == exp_firings
    assert sorted(r.line_seq for r in job.side_output().collect()) == exp_side


def test_stream_reads_lines_once_for_rejects_and_once_for_windows(spark, tmp_path):
    """Made-up lines: valid ones, a repeated one, and ones without a time or any text."""
    from keyfold.streaming.late_windows import LateWindowJob, run_late_window_stream

    lines = [(1, "a,2020-01-01 00:00:01.000"), (2, "a"), (3, None), (4, "b,soon"), (5, "a,2020-01-01 00:00:09.000"), (5, "a,2020-01-01 00:00:09.000"), (6, ",2020-01-01 00:01:00.000")]
    schema = "line_seq bigint, value string"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(str(tmp_path / "inbox"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "inbox")).mapInPandas(counted, schema)
    job = LateWindowJob(spark, str(tmp_path / "job"))
    job.flush(run_late_window_stream(stream, job, str(tmp_path / "checkpoint")))
    assert read.value == 2 * len(lines)
    rejected = spark.read.parquet(str(tmp_path / "job/quarantine")).select("line_seq", "value", "reason")
    assert sorted(map(tuple, rejected.collect())) == [(2, "a", "fewer than two fields"), (3, None, "null line"), (4, "b,soon", "unparsable time")]
    firings = [(r.key, r.window_start_ms % 60_000, r["count"]) for r in job.firings().collect()]
    assert sorted(firings) == [("", 0, 1), ("", 55_000, 1), ("a", 0, 3), ("a", 5_000, 2), ("a", 55_000, 1)]
