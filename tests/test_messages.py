"""The behaviour message decoder against Python's json module, record by record."""

from __future__ import annotations

import json
import re

from pyspark.sql import functions as F

from keyfold.functions.messages import utf8_text
from keyfold.plans.usage import page_text
from keyfold.sources.topic import read_topic, with_behavior

_DIGITS = re.compile(r"[+-]?[0-9]+")


def expected(value):
    if value is None or len(value) == 0:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict) or obj.get("id") is None or obj.get("behavior") is None:
        return None
    ts = obj.get("ts")
    if isinstance(ts, bool) or ts is None:
        return None
    if isinstance(ts, str):
        if not _DIGITS.fullmatch(ts):
            return None
        ts = int(ts)
    elif not isinstance(ts, int):
        return None

    def text(v):
        return v if isinstance(v, str) else json.dumps(v)

    return text(obj["id"]), text(obj["behavior"]), ts


def test_decoder_matches_python_json(spark, odd_dir):
    rows = with_behavior(read_topic(spark, odd_dir, "behavior_topic")).select("value", "_msg").collect()
    for r in rows:
        got = None if r._msg.reason else (r._msg.id, r._msg.behavior, r._msg.ts)
        assert got == expected(r.value), bytes(r.value or b"")[:200]


def test_handmade_messages(spark):
    # Made-up messages covering each rule.
    cases = {
        b'{"id":"a","behavior":"b","ts":12}': ("a", "b", 12),
        b' \n{"behavior":"b ","id":1000,"ts":"-12"}\t': ("1000", "b ", -12),
        b'{"id":"\\u0041","behavior":"B","ts":1,"x":{"y":[1]}}': ("A", "B", 1),
        b'{"id":"a","behavior":"b","ts":12} tail': None,
        b'{"id":"a","behavior":"b","ts":12}{"id":"c"}': None,
        b'{"id":"a","behavior":"b","ts":12}],[{"id":"c"}': None,
        b'[{"id":"a","behavior":"b","ts":12}]': None,
        b"{'id':'a','behavior':'b','ts':12}": None,
        b'{"id":"a","behavior":"b","ts":1.0}': None,
        b'{"id":"a","behavior":"b","ts":1e3}': None,
        b'{"id":"a","behavior":"b","ts":" 12"}': None,
        b'{"id":1.50,"behavior":1e2,"ts":12}': ("1.50", "1e2", 12),
        b'{"x":{"id":7.5},"s":"\\\\\\": 2.5, [3]","id":-0,"behavior" : 1E+05 ,"ts":12,"l":[1.0,-2]}': ("-0", "1E+05", 12),
        b'{"id":0.10,"x":"' + b'\\n: 1.0,' * 5000 + b'","behavior":"1.50","ts":12}': ("0.10", "1.50", 12),
        b'{"id":01.5,"behavior":"b","ts":12}': None,
        b'{"id":1.,"behavior":"b","ts":12}': None,
        b'{"id":1.5.2,"behavior":"b","ts":12}': None,
        b'{"id":1.5x,"behavior":"b","ts":12}': None,
        b'{1.5:2,"id":1.5,"behavior":"b","ts":12}': None,
        b'{"id":null,"behavior":"b","ts":12}': None,
        b'{"behavior":"b","ts":12}': None,
        b'{"id":"a","behavior":"b"}': None,
        b'\xff{"id":"a","behavior":"b","ts":12}': None,
        b"": None,
        b'"{}"': None,
        b"]": None,
        b"],": None,
        b"{}]": None,
        b"[": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "value binary")
    for r in with_behavior(df).collect():
        got = None if r._msg.reason else (r._msg.id, r._msg.behavior, r._msg.ts)
        key = None if r.value is None else bytes(r.value)
        assert got == cases.get(key), key


def test_page_of_messages_with_repeated_fields(spark):
    # Made-up messages.
    cases = {
        b'{"page":"a","x":1,"x":2}': "a",
        b'{"page":"a","x":{"y":1,"y":2},"page":"b"}': "b",
        b'{"page":{"y":1,"y":2}}': None,
        b'{"page":5}': None,
        b'{"page":null}': None,
        b'{}': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "value binary")
    assert {bytes(r.value): r.page for r in df.select("value", page_text(F.col("value")).alias("page")).collect()} == cases


def test_text_repair_matches_python_replacement(spark, odd_dir):
    for name in ("behavior_topic", "visit_topic"):
        rows = read_topic(spark, odd_dir, name).select("value", utf8_text(F.col("value")).alias("m")).collect()
        for r in rows:
            if r.value is not None:
                assert r.m == bytes(r.value).decode("utf-8", errors="replace")
