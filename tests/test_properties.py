"""Property tests: the split rule and the message decoder on generated input."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.functions.text import split_tokens
from keyfold.sources.topic import with_behavior
from test_messages import expected


def java_split(text: str, sep: str) -> list[str]:
    """Split keeping leading and inner empty tokens, dropping trailing ones."""
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if text == "" or parts else ([] if text else [""])


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=["a", "B", " ", ",", "\t", "\n", "é"], max_size=12), min_size=200, max_size=200))
def test_split_rule_matches_its_statement(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select("v", split_tokens(F.col("v")).alias("s"), split_tokens(F.col("v"), ",").alias("c")).collect()
    for r in rows:
        assert list(r.s) == (java_split(r.v, " ") if r.v != "" else [""])
        assert list(r.c) == (java_split(r.v, ",") if r.v != "" else [""])


# Bare non-integer numbers are left out of id and behavior: Spark renders them
# in its own number format, not as the message wrote them.
texts_and_ints = st.one_of(
    st.none(), st.integers(-10**12, 10**12), st.text(alphabet=["a", "1", "-", "+", " ", "é", '"', "\\"], max_size=6),
)
ts_values = st.one_of(texts_and_ints, st.booleans(), st.floats(allow_nan=False, allow_infinity=False))
fields = st.fixed_dictionaries(
    {},
    optional={"id": texts_and_ints, "behavior": texts_and_ints, "ts": ts_values,
              "extra": st.dictionaries(st.text(max_size=3), ts_values, max_size=2)},
)


def render(obj, style: int, tail: str) -> bytes:
    text = json.dumps(obj, ensure_ascii=style % 2 == 0, indent=2 if style % 3 == 0 else None)
    return ((" \n" if style % 5 == 0 else "") + text + tail).encode("utf-8")


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(fields, st.integers(0, 29), st.sampled_from(["", " ", "\n", " x", "}", "]"])),
                min_size=300, max_size=300))
def test_decoder_matches_python_json(spark, cases):
    values = [render(obj, style, tail) for obj, style, tail in cases]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    for r in with_behavior(df).collect():
        got = None if r._msg.reason else (r._msg.id, r._msg.behavior, r._msg.ts)
        assert got == expected(r.value), bytes(r.value)
