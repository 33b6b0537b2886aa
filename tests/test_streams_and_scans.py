"""Stream forms equal batch forms for any micro-batch cut; bucketed scans equal plain windows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from keyfold.operators.keyed_table import merged
from keyfold.operators.scan import order_ranges, previous, running
from keyfold.plans import behavior
from keyfold.operators import windows
from keyfold.sources.tables import read_table, stream_table
from keyfold.streaming import batches
from keyfold.streaming.table_changes import CHANGE, follow_table


def _tuple_rows(n: int, seed: int = 7):
    rng = random.Random(seed)
    words = ["hello", "Hello", "hello ", "stream", "world", "a"]
    rows = []
    for seq in range(1, n + 1):
        weight = None if rng.random() < 0.15 else rng.choice([1, -3, 7, 2**31 - 1, 0])
        rows.append((seq, rng.choice(["source", "source1", "Source"]), rng.choice(words), weight))
    return rows


def _write_parts(rows, parts: int) -> str:
    folder = tempfile.mkdtemp(prefix="keyfold-parts-")
    size = (len(rows) + parts - 1) // parts
    schema = pa.schema([("seq", pa.int64()), ("source", pa.string()), ("word", pa.string()), ("weight", pa.int32())])
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in chunk], schema=schema)
        pq.write_table(table, os.path.join(folder, f"tuple_feed-{i:03d}.parquet"))
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"tuple_feed-{i:03d}.parquet"), (stamp, stamp))
    return folder


def _same(a, b):
    cols = a.columns
    assert sorted(map(tuple, a.select(*cols).collect()), key=repr) == sorted(map(tuple, b.select(*cols).collect()), key=repr)


def test_bucketed_scans_equal_plain_windows(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["x", "y", "z", None]), None if rng.random() < 0.2 else rng.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    aggs = {"s": ("sum", F.col("v")), "c": ("count", None), "mx": ("max", F.col("v")),
            "mn": ("min", F.col("v")), "f": ("first", F.col("v"))}
    for exclusive in (False, True):
        plain = running(df, ["k"], ["seq"], aggs, exclusive=exclusive)
        split = running(df, ["k"], ["seq"], aggs, exclusive=exclusive, bucket_rows=7)
        _same(plain, split)
    _same(previous(df, ["k"], ["seq"], {"pv": "v"}), previous(df, ["k"], ["seq"], {"pv": "v"}, bucket_rows=5))
    glob = running(df, [], ["seq"], {"m": ("max", F.col("v"))}, bucket_rows=9)
    _same(glob, running(df, [], ["seq"], {"m": ("max", F.col("v"))}))


def test_repeated_batches_count_events_once(spark, small_dir, tmp_path):
    topic = read_table(spark, small_dir, "behavior_topic")
    first, second = topic.where("partition = 0"), topic.where("partition <> 0")
    for rows, number in ((first, 0), (second, 1), (second, 1), (first, 0)):
        behavior.commit_counts(rows, number, str(tmp_path))
    counts = merged(spark.read.parquet(f"{tmp_path}/table"))
    _same(counts.select("id", "behavior", "num", "ts"), behavior.sequence_merge(spark, small_dir))


def test_table_reader_gets_each_later_change_once(spark, tmp_path):
    """A reader that starts at a later version gets that version whole, and after a stop only what is new."""
    changes, checkpoint = f"{tmp_path}/changes", f"{tmp_path}/checkpoint"
    seen = []

    def add(*rows):
        rows = [(op, commit and dt.datetime(2026, 3, 2, commit), "u", "buy", num, num) for op, commit, num in rows]
        spark.createDataFrame(rows, CHANGE).write.mode("append").parquet(changes)

    def read():
        follow_table(spark, changes, checkpoint, lambda rows, number: seen.extend((number, r.op, r.commit and r.commit.hour, r.num) for r in rows.collect()))

    add(("+I", None, 1))
    add(("-U", 5, 1), ("+U", 5, 3))
    read()
    assert seen == [(0, "+I", None, 3)]
    read()
    add(("-U", 6, 3), ("+U", 6, 4))
    add(("-U", 7, 4), ("+U", 7, 9))
    read()
    read()
    assert sorted(seen[1:]) == [(1, "+U", 6, 4), (1, "+U", 7, 9), (1, "-U", 6, 3), (1, "-U", 7, 4)]


def test_one_far_off_time_does_not_undo_the_ranges(spark):
    """Also when times lie at both ends of 64 bits."""
    rows = spark.range(10_000).select("id", F.when(F.col("id") == 0, -(2**63)).when(F.col("id") == 1, 2**63 - 1).otherwise(F.col("id")).alias("t"))
    for bucket_rows, most in ((1_000_000, 2_000), (20, 400)):
        sizes = rows.groupBy(order_ranges(rows, ["t"], bucket_rows)).count().collect()
        assert max(r["count"] for r in sizes) <= most
    with_sessions = windows.sessions(rows, [], "t", ["id"], 5)
    assert {r["count"] for r in with_sessions.groupBy("session_start").count().collect()} == {1, 9_998}


def _cut(table: pa.Table, name: str, parts: int) -> str:
    """The table in consecutive files, the oldest first."""
    folder = tempfile.mkdtemp(prefix="keyfold-parts-")
    size = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_count_jobs_do_not_depend_on_batch_cuts(spark, odd_dir, tmp_path):
    topic = pq.read_table(os.path.join(odd_dir, "behavior_topic.parquet")).sort_by([("partition", "ascending"), ("offset", "ascending")])
    folder = _cut(topic, "behavior_topic", 3)
    counts = behavior.count_events(stream_table(spark, folder, "behavior_topic", max_files_per_trigger=1), str(tmp_path))
    assert len(os.listdir(tmp_path / "batches")) == 3
    _same(counts, behavior.sequence_merge(spark, odd_dir))
    _same(behavior.streaming_behavior_counts(spark, folder), behavior.sequence_merge(spark, odd_dir))
