"""Small hand-built inputs with known results: split rule, keyed triples, windows,
event time, the key table, protobuf bytes and transaction alerts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyfold.functions.text import split_tokens
from keyfold.operators import event_time as et
from keyfold.operators import keyed_table as kt
from keyfold.operators import rolling, windows
from keyfold.operators.union import union_all_strict
from keyfold.plans.transactions import small_then_large
from keyfold.plans.visits import decode_visits, encode_visits

import pytest

UTC = dt.timezone.utc


def test_split_rule(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb": ["a\tb"],
        "a \n": ["a", "\n"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: list(r.t) for r in df.select("v", split_tokens(F.col("v")).alias("t")).collect()}
    assert got == cases


TRIPLES = [
    (1, "source", "hello", 3),
    (2, "source", "stream", 4),
    (3, "source", "world", 5),
    (4, "source", "hello", 6),
    (5, "source", "batch", 7),
    (6, "source", "stream", 8),
]
TRIPLE_SCHEMA = "seq bigint, source string, word string, weight int"


@pytest.mark.parametrize("bucket_rows", [1_000_000, 2])
def test_keyed_triples(spark, bucket_rows):
    df = spark.createDataFrame(TRIPLES, TRIPLE_SCHEMA)
    a2 = rolling.rolling_sum(df, ["source", "word"], ["seq"], "weight", bucket_rows=bucket_rows)
    assert [(r.word, r.weight_sum) for r in a2.orderBy("seq").collect()] == [
        ("hello", 3), ("stream", 4), ("world", 5), ("hello", 9), ("batch", 7), ("stream", 12)
    ]
    a4 = rolling.rolling_extreme(df, ["source"], ["seq"], "weight", ["word"], bucket_rows=bucket_rows)
    assert [(r.word, r.weight) for r in a4.orderBy("seq").collect()] == [("hello", w) for w in (3, 4, 5, 6, 7, 8)]
    a6 = rolling.rolling_extreme(df, ["source"], ["seq"], "weight", ["word"], largest=False, bucket_rows=bucket_rows)
    assert [(r.word, r.weight) for r in a6.orderBy("seq").collect()] == [("hello", 3)] * 6
    tied = spark.createDataFrame(TRIPLES + [(7, "source", "tie", 8)], TRIPLE_SCHEMA)
    a5 = rolling.rolling_extreme_by(tied, ["source"], "seq", "weight", ["word", "weight"], bucket_rows=bucket_rows)
    assert [(r.winner.word, r.winner.weight) for r in a5.orderBy("seq").collect()] == [
        ("hello", 3), ("stream", 4), ("world", 5), ("hello", 6), ("batch", 7), ("stream", 8), ("stream", 8)
    ]


def test_union_keeps_duplicates_and_rejects_other_types(spark):
    left = spark.createDataFrame(TRIPLES[:3], TRIPLE_SCHEMA)
    assert union_all_strict(left, left).count() == 6
    other = spark.createDataFrame([(1, "s", "w", 1.5)], "seq bigint, source string, word string, weight double")
    with pytest.raises(TypeError):
        union_all_strict(left, other)


def _ts(seconds: float) -> dt.datetime:
    return dt.datetime(2022, 2, 6, 18, 0, 0, tzinfo=UTC) + dt.timedelta(seconds=seconds)


def test_time_windows(spark):
    df = spark.createDataFrame([(1, "k", _ts(s), 1.0) for s in (1, 8, 12)], "id long, key string, ts timestamp, amount double")
    base = _ts(0)

    def starts(out):
        return sorted(((r.window_start.replace(tzinfo=UTC) - base).total_seconds(), r.cnt) for r in out.collect())

    assert starts(windows.windowed_totals(df, ["key"], "ts", "amount", "10 seconds")) == [(0, 2), (10, 1)]
    assert starts(windows.windowed_totals(df, ["key"], "ts", "amount", "10 seconds", "10 seconds", "2 seconds")) == [
        (-8, 1), (2, 1), (12, 1)
    ]
    assert starts(windows.windowed_totals(df, ["key"], "ts", "amount", "10 seconds", "5 seconds")) == [
        (-5, 1), (0, 2), (5, 2), (10, 1)
    ]


@pytest.mark.parametrize("bucket_rows", [1_000_000, 1])
def test_sessions_merge_at_exactly_the_gap(spark, bucket_rows):
    df = spark.createDataFrame(
        [(i, "k", _ts(s), 1.0) for i, s in enumerate((0, 5, 10.001))], "id long, key string, ts timestamp, amount double"
    )
    out = windows.session_totals(df, ["key"], "ts", ["id"], "amount", 5.0, bucket_rows=bucket_rows)
    got = sorted(((r.session_start.replace(tzinfo=UTC) - _ts(0)).total_seconds(),
                  (r.session_end.replace(tzinfo=UTC) - _ts(0)).total_seconds(), r.cnt) for r in out.collect())
    assert got == [(0, 10, 2), (10.001, 15.001, 1)]


@pytest.mark.parametrize("bucket_rows", [1_000_000, 2])
def test_count_windows(spark, bucket_rows):
    df = spark.createDataFrame([(i, "w", i) for i in range(1, 8)], "seq long, word string, weight int")
    full = windows.count_windows(df, ["word"], "seq", "weight", 5, bucket_rows=bucket_rows)
    assert [r.weight_sum for r in full.collect()] == [15]
    sliding = windows.sliding_count_windows(df, ["word"], "seq", "weight", 5, 3, bucket_rows=bucket_rows)
    assert sorted(r.weight_sum for r in sliding.collect()) == [6, 20]
    threes = windows.count_windows(df, ["word"], "seq", "weight", 3, bucket_rows=bucket_rows)
    assert sorted(r.weight_sum for r in threes.collect()) == [6, 15]


OUT_OF_ORDER = [
    ("hello", 1.000), ("hello", 2.000), ("stream", 6.000), ("hello", 3.000), ("hello", 4.888), ("hello", 7.000),
    ("hello", 12.000), ("hello", 12.001), ("hello", 9.000), ("hello", 14.001), ("hello", 8.000), ("hello", 4.000),
]


def _events(spark, n):
    rows = [(i + 1, k, _ts(s)) for i, (k, s) in enumerate(OUT_OF_ORDER[:n])]
    return spark.createDataFrame(rows, "line_seq long, key string, ts timestamp")


def _firings(spark, n, bucket_rows):
    ev = _events(spark, n)
    pairs = et.classified_pairs(ev, ["line_seq"], F.unix_millis("ts"), 2001, 10_000, 5_000, 2_000, bucket_rows)
    firings = et.window_firings(pairs, ["key"], ["line_seq"], bucket_rows)
    base = int(_ts(0).timestamp() * 1000)
    got = sorted(
        (r.key, (r.window_start_ms - base) / 1000, r["count"], None if r.watermark_ms is None else (r.watermark_ms - base) / 1000)
        for r in firings.collect()
    )
    side = et.side_output(pairs, ["key"], ["line_seq"], 2_000)
    return got, sorted(r.line_seq for r in side.collect())


@pytest.mark.parametrize("bucket_rows", [1_000_000, 2])
def test_event_time_firings(spark, bucket_rows):
    got, side = _firings(spark, 7, bucket_rows)
    assert got == sorted([
        ("hello", -5.0, 4, 4.999), ("hello", 0.0, 5, 9.999), ("stream", 0.0, 1, 9.999),
        ("hello", 5.0, 2, None), ("stream", 5.0, 1, None), ("hello", 10.0, 1, None),
    ])
    assert side == []
    got, side = _firings(spark, 12, bucket_rows)
    assert ("hello", 0.0, 6, 10.0) in got
    finals = {(k, s): c for k, s, c, w in got if w is None}
    assert finals == {("hello", 5.0): 6, ("stream", 5.0): 1, ("hello", 10.0): 3}
    assert side == [12]


def test_watermark_after_each_line(spark):
    ev = _events(spark, 4)
    wm = et.watermark(ev, ["line_seq"], F.unix_millis("ts"), 2001, inclusive=True)
    base = int(_ts(0).timestamp() * 1000)
    assert [(r.wm_ms - base) / 1000 for r in wm.orderBy("line_seq").collect()] == [-1.001, -0.001, 3.999, 3.999]


def test_key_table_commits(spark):
    schema = "id string, behavior string, ts long"
    c1 = spark.createDataFrame([("u1", "click", 100), ("u1", "click", 300), ("u2", "view", 200)], schema)
    c2 = spark.createDataFrame([("u1", "click", 150), ("u1", "view", 400)], schema)
    t1 = kt.upsert_events(kt.empty_table(spark), c1)
    ch2 = kt.single_commit_changelog(t1, c2)
    assert sorted(tuple(r) for r in ch2.collect()) == sorted([
        ("-U", "u1", "click", 2, 300), ("+U", "u1", "click", 3, 300), ("+I", "u1", "view", 1, 400)
    ])
    t2 = kt.upsert_events(t1, c2)
    assert sorted(tuple(r) for r in t2.collect()) == [("u1", "click", 3, 300), ("u1", "view", 1, 400), ("u2", "view", 1, 200)]
    both = c1.withColumn("c", F.lit(1)).unionByName(c2.withColumn("c", F.lit(2)))
    hourly = kt.per_commit_changelog(kt.empty_table(spark), both, F.col("c"))
    assert sorted(tuple(r)[1:] for r in hourly.collect()) == sorted([
        ("+I", "u1", "click", 2, 300), ("+I", "u2", "view", 1, 200),
        ("-U", "u1", "click", 2, 300), ("+U", "u1", "click", 3, 300), ("+I", "u1", "view", 1, 400),
    ])


VISITS = [
    (1, "6f5a0abd8u9ty5", (1700000000000, 1700000001000), "0a0e3666356130616264387539747935120e0880d095ffbc3110e8d795ffbc31"),
    (2, "a", None, "0a0161"),
    (3, "a", (None, None), "0a01611200"),
    (4, "a", (0, None), "0a016112020800"),
    (5, "a", (1, 300), "0a01611205080110ac02"),
    (6, "a", (-1, None), "0a0161120b08ffffffffffffffffff01"),
]


def test_protobuf_bytes(spark):
    rows = [(i, r, t) for i, r, t, _ in VISITS] + [(7, None, None)]
    df = spark.createDataFrame(rows, "visit_id long, request_id string, visit_time_range struct<start_time:long,end_time:long>")
    payloads, rejected = encode_visits(df)
    assert {r.visit_id: bytes(r.payload).hex() for r in payloads.collect()} == {i: h for i, _, _, h in VISITS}
    assert [r.visit_id for r in rejected.collect()] == [7]
    back = decode_visits(payloads, "payload", ["visit_id"]).collect()
    assert {r.visit_id: (r.request_id, None if r.visit_time_range is None else tuple(r.visit_time_range)) for r in back} == {
        i: (r, t) for i, r, t, _ in VISITS
    }


def test_protobuf_decode_rules(spark):
    # Made-up byte strings: empty, truncated, an unknown field, repeated fields, invalid UTF-8.
    vectors = ["", "0a0561", "0a01611805", "0a0161120208010a016212021002", "0a02ff61"]
    df = spark.createDataFrame([(i, bytes.fromhex(v)) for i, v in enumerate(vectors)] + [(9, None)], "offset long, value binary")
    got = {r.offset: r for r in decode_visits(df, keep=["offset"]).collect()}
    assert not got[0].valid and not got[1].valid and not got[9].valid
    assert (got[2].request_id, got[2].visit_time_range) == ("a", None)
    assert (got[3].request_id, tuple(got[3].visit_time_range)) == ("b", (1, 2))
    assert got[4].request_id == "�a"


def test_small_then_large(spark):
    rows = []
    txn = 0
    for account, pairs in {1: [(0, 0.5), (30, 600)], 2: [(0, 0.5), (10, 20), (20, 600)],
                           3: [(0, 0.5), (60, 600)], 4: [(0, 1.0), (5, 600)]}.items():
        for s, amount in pairs:
            txn += 1
            rows.append((txn, account, _ts(s), float(amount)))
    df = spark.createDataFrame(rows, "txn_id long, account_id long, ts timestamp, amount double")
    assert [r.id for r in small_then_large(df).collect()] == [1]


def test_plain_sinks_keep_text_exactly(spark, tmp_path):
    from keyfold.sinks.files import read_lines, write_csv
    from keyfold.sinks.topic import json_value

    df = spark.createDataFrame([("a,b", 'q"x', 1), ("", " s ", None), ("\\t", "é", -5)],
                               "source string, word string, weight_sum bigint")
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(r.line for r in read_lines(spark, str(tmp_path / "csv")).collect()) == sorted(
        ['a,b,q"x,1', ", s ,", "\\t,é,-5"]
    )
    row = spark.createDataFrame([('a"b', None, None, 3)], "id string, behavior string, num bigint, ts bigint")
    text = bytes(row.select(json_value(["id", "behavior", "num", "ts"]).alias("v")).first().v).decode()
    assert text == '{"id":"a\\"b","behavior":null,"num":null,"ts":3}'


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_folding_hourly_changes_gives_the_merged_table(spark, request, folder_name):
    from pyspark.sql import Window

    from keyfold.plans import behavior

    folder = request.getfixturevalue(folder_name)
    snapshot = spark.read.parquet(f"{folder}/behavior_snapshot.parquet")
    changes = behavior.multi_commit_changelog(spark, folder).where(F.col("op").isin("+I", "+U"))
    last = changes.withColumn(
        "_r", F.row_number().over(Window.partitionBy("id", "behavior").orderBy(F.col("commit").desc()))
    ).where("_r = 1").select("id", "behavior", "num", "ts")
    untouched = snapshot.join(last, ["id", "behavior"], "left_anti").select("id", "behavior", "num", "ts")
    folded = untouched.unionByName(last)
    merged = behavior.aggregate_upsert(spark, folder)
    assert sorted(map(tuple, folded.collect())) == sorted(map(tuple, merged.collect()))


def test_insert_pairs_by_position_and_rejects_bad_sources(spark):
    from keyfold.plans.behavior import insert_into
    from keyfold.sources.tables import KEY_TABLE

    src = spark.createDataFrame([("u", "view", 2, 5)], "a string, b string, c int, d int")
    out = insert_into(src, KEY_TABLE)
    assert out.columns == ["id", "behavior", "num", "ts"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["string", "string", "bigint", "bigint"]
    assert tuple(out.first()) == ("u", "view", 2, 5)
    with pytest.raises(ValueError):
        insert_into(src.drop("d"), KEY_TABLE)
    with pytest.raises(TypeError):
        insert_into(spark.createDataFrame([("u", "v", [1], 5)], "a string, b string, c array<int>, d int"), KEY_TABLE)
