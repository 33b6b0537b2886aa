"""Protobuf ingest against a minimal wire-format parser written for the test."""

from __future__ import annotations

from keyfold.plans.visits import decode_visits
from keyfold.sources.tables import read_table


def _varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = value = 0
    while True:
        if i >= len(buf) or shift > 63:
            raise ValueError("truncated varint")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return value, i


def _signed(v: int) -> int:
    v &= (1 << 64) - 1
    return v - (1 << 64) if v >> 63 else v


def _fields(buf: bytes):
    i = 0
    while i < len(buf):
        tag, i = _varint(buf, i)
        number, kind = tag >> 3, tag & 7
        if number == 0:
            raise ValueError("field number 0")
        if kind == 0:
            v, i = _varint(buf, i)
            yield number, kind, v
        elif kind == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise ValueError("truncated bytes")
            yield number, kind, buf[i:i + n]
            i += n
        elif kind == 1:
            if i + 8 > len(buf):
                raise ValueError("truncated fixed64")
            i += 8
        elif kind == 5:
            if i + 4 > len(buf):
                raise ValueError("truncated fixed32")
            i += 4
        else:
            raise ValueError("bad wire type")


def expected(value):
    if value is None:
        return None
    try:
        rid, rng = None, None
        for number, kind, v in _fields(bytes(value)):
            if number == 1 and kind == 2:
                rid = v
            elif number == 2 and kind == 2:
                rng = dict(rng or {"start_time": None, "end_time": None})
                for n2, k2, v2 in _fields(v):
                    if n2 == 1 and k2 == 0:
                        rng["start_time"] = _signed(v2)
                    elif n2 == 2 and k2 == 0:
                        rng["end_time"] = _signed(v2)
    except ValueError:
        return None
    if rid is None:
        return None
    return rid.decode("utf-8", errors="replace"), None if rng is None else (rng["start_time"], rng["end_time"])


def test_ingest_matches_wire_parser(spark, odd_dir):
    topic = read_table(spark, odd_dir, "visit_topic")
    rows = decode_visits(topic, "value", ["partition", "offset", "value"]).collect()
    assert len(rows) == topic.count()
    for r in rows:
        exp = expected(r.value)
        got = None if not r.valid else (r.request_id, None if r.visit_time_range is None else tuple(r.visit_time_range))
        assert got == exp, bytes(r.value or b"").hex()
        assert (r.error is None) == r.valid
