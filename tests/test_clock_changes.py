"""Event times are read and written in UTC, also when the session's zone changes its clocks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyfold.functions.messages import decode_behavior
from keyfold.functions.timeparse import format_utc, parse_utc


@pytest.mark.parametrize("text", ["2026-03-08 02:30:00.000", "2026-11-01 06:30:00.125", "2026-11-01 05:30:00.007"])
def test_times_near_clock_changes(spark, text):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        parsed = spark.createDataFrame([(text,)], "t string").select(parse_utc(F.col("t")).alias("ts"))
        row = parsed.select(F.unix_millis("ts").alias("ms"), format_utc(F.col("ts")).alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    expected = spark.sql(f"SELECT unix_millis(TIMESTAMP '{text} UTC') AS ms").first()
    assert (row.ms, row.back) == (expected.ms, text)


def test_line_break_after_a_quoted_number_is_no_integer(spark):
    value = rb'{"id":"a","behavior":"b","ts":"12\n"}'
    row = decode_behavior(spark.createDataFrame([(value,)], "value binary")).select("_msg.*").first()
    assert row.ts is None and row.reason == "ts is not an integer"
