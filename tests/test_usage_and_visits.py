"""Visit totals, named messages, caller-supplied folds and stream copies on small rows.

All rows are made up for these tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from keyfold.functions.proto import decode_one
from keyfold.operators.rolling import rolling_fold
from keyfold.plans import journeys, tuples, usage, visits
from keyfold.plans.transactions import spend_within
from keyfold.session import fresh_dir
from keyfold.sources.tables import TOPIC, read_table, stream_table


def test_visit_durations_equal_a_plain_loop(spark, odd_dir):
    rows, totals = [], defaultdict(lambda: [0, 0])
    for r in read_table(spark, odd_dir, "visit_topic").collect():
        valid, request_id, times, _ = decode_one(None if r.value is None else bytes(r.value))
        if valid and times and None not in times.values() and 0 <= times["end_time"] - times["start_time"] < 1 << 63:
            duration = times["end_time"] - times["start_time"]
            rows.append((r.partition, r.offset, request_id, duration))
            totals[request_id][0] += 1
            totals[request_id][1] += duration
    got = [tuple(r) for r in visits.visit_durations(spark, odd_dir).collect()]
    key = lambda r: tuple(map(str, r))
    assert sorted(got, key=key) == sorted([(*r, *totals[r[2]]) for r in rows], key=key)


def test_time_range_messages(spark):
    rows = spark.createDataFrame(
        [(1, "a", (1, 300)), (2, None, (-1, None)), (3, "c", (None, None)), (4, "d", None), (5, "e", (0, None))],
        "visit_id bigint, request_id string, visit_time_range struct<start_time:bigint,end_time:bigint>",
    )
    got = {r.visit_id: bytes(r.payload).hex() for r in visits.encode_messages(rows, "visitTime").collect()}
    assert got == {1: "080110ac02", 2: "08" + "ff" * 9 + "01", 3: "", 5: "0800"}
    with pytest.raises(ValueError, match="unknown message type"):
        visits.encode_messages(rows, "visit")


def test_fold_sees_records_in_order_and_keeps_the_first(spark):
    rows = [(3, "a", "z"), (1, "a", "x"), (2, None, "n"), (2, "a", "y"), (5, None, "m")]
    df = spark.createDataFrame(rows, "at bigint, word string, text string")
    out = rolling_fold(df, "word", "at", lambda result, record: (result[0], result[1] + record[1])).collect()
    assert {(r.word, r.at): r.text for r in out} == {
        ("a", 1): "x", ("a", 2): "xy", ("a", 3): "xyz", (None, 2): "n", (None, 5): "nm",
    }
    assert rolling_fold(df.limit(0), "word", "at", max).count() == 0


@pytest.mark.parametrize("bucket_rows", [1, 1_000_000])
def test_fold_of_a_hot_word_is_split_and_equals_one_pass(spark, bucket_rows):
    rng = random.Random(3)
    rows = [(k, f"s{k}", rng.choice(["hot", "hot", "hot", "a", None]), rng.choice([None, -9, -2, 1, 2, 5])) for k in range(600)]
    df = spark.createDataFrame(rows, "seq bigint, source string, word string, weight bigint")
    want, held = [], {}
    for seq, source, word, weight in rows:
        if word in held:
            weight = max(0, (held[word] or 0) + (weight or 0))
        held[word] = weight
        want.append((seq, source, word, weight))
    split = rolling_fold(df, "word", "seq", tuples.BALANCE_AT_LEAST_ZERO, bucket_rows)
    assert sorted(map(tuple, split.collect()), key=lambda r: r[0]) == want


def test_split_fold_of_no_rows(spark):
    df = spark.createDataFrame([], "seq bigint, source string, word string, weight bigint")
    assert rolling_fold(df, "word", "seq", tuples.BALANCE_AT_LEAST_ZERO).count() == 0


def test_spend_does_not_depend_on_time_blocks(spark, small_dir):
    txns = read_table(spark, small_dir, "transactions")
    assert spend_within(txns, 60, 3600).exceptAll(spend_within(txns, 60, 61)).count() == 0


def test_stream_copies_do_not_depend_on_batch_cuts(spark):
    """Retries are found across micro-batches, and only within their partition."""
    values = [b"one", b"two", b"one", None, b"", b"", b"two", b"one"]
    keys = [None, b"k", None, None, None, None, b"k", b""]
    inbox = fresh_dir(spark, "inbox")
    for at, (key, value) in enumerate(zip(keys, values)):
        row = [("t", p, at, None, key, value) for p in (0, 1)]
        spark.createDataFrame(row, TOPIC).coalesce(1).write.parquet(f"{inbox}/part={at}")
    for files in (None, 2):
        stream = stream_table(spark, inbox, "behavior_topic", files, dedicated=True)
        kept = usage.deduplicate_stream(stream, fresh_dir(spark, "copy")).where(F.col("partition") == 1)
        assert sorted(r.offset for r in kept.collect()) == [0, 1, 3, 4, 5, 7]


def test_open_visits_equal_a_count_of_every_moment(spark):
    hour = 3_600_000
    rng = random.Random(3)
    rows = [(start, start + rng.choice([0, 1, 900, hour, 3 * hour])) for start in (rng.randrange(-2 * hour, 4 * hour, 450) for _ in range(300))]
    rows += [(hour, hour), (hour, hour), (9 * hour, (1 << 63) - 1), (-(1 << 63), 5 - (1 << 63))]
    expected = set()
    for number in {start // hour for start, _ in rows}:
        moments = {max(number * hour, -(1 << 63)), *(start for start, _ in rows if start // hour == number)}
        peak, back = max((sum(start <= at <= end for start, end in rows), -at) for at in moments)
        expected.add((number, sum(start // hour == number for start, _ in rows), peak, -back))
    got = visits.open_visits(spark.createDataFrame(rows, "start bigint, end bigint"))
    assert {tuple(r) for r in got.collect()} == expected
    assert visits.open_visits(spark.createDataFrame([], "start bigint, end bigint")).count() == 0


def test_most_active_users_equal_a_count_of_every_window(spark):
    """Ties, repeated events, a missing id, quiet times and both ends of the 64-bit range."""
    low, high = -(1 << 63), (1 << 63) - 1
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "a", "b", "B", None, *map(str, range(12))]), rng.randrange(-90, 90) * 7) for _ in range(400)]
    rows += [("a", 5000), ("b", 5000), ("a", 5029), *[("end", at) for at in (low, low + 29, low + 70, high - 70, high)]]
    found = defaultdict(lambda: defaultdict(int))
    for user, ts in rows:
        for k in range(4):
            found[ts // 30 * 30 - k * 30][user] += 1
    expected = []
    for start, users in found.items():
        if low <= start and start + 120 <= high:
            order = sorted(users.items(), key=lambda u: (-u[1], u[0] is not None, u[0] or ""))
            expected += [(start, start + 120, place, *user) for place, user in enumerate(order[:3], 1)]
    events = spark.createDataFrame(rows, "id string, ts bigint")
    got = journeys.most_active(events, top=3, window_ms=120, slide_ms=30)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:3]) == sorted(expected, key=lambda r: r[:3])
    assert journeys.most_active(events.limit(0)).count() == 0


def test_only_users_that_can_get_a_place_are_ranked(spark):
    counts = spark.range(1000).selectExpr("id % 2 AS window", "string(id) AS id", "id div 4 AS events")
    counts = counts.union(spark.createDataFrame([(2, "few", 1)], counts.schema))
    left = journeys.contenders(counts, 3).collect()
    assert sorted((r.window, r.id) for r in left) == [(0, "992"), (0, "994"), (0, "996"), (0, "998"), (1, "993"), (1, "995"), (1, "997"), (1, "999"), (2, "few")]


def test_visit_peaks_ignore_redelivery(spark, odd_dir, tmp_path):
    topic = read_table(spark, odd_dir, "visit_topic")
    topic.union(topic.withColumn("offset", F.col("offset") + 1_000_000)).write.parquet(f"{tmp_path}/visit_topic.parquet")
    once, twice = visits.visit_peaks(spark, odd_dir), visits.visit_peaks(spark, str(tmp_path))
    assert sorted(once.collect()) == sorted(twice.collect()) != []
