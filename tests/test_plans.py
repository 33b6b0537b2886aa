"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from keyfold.operators.rolling import rolling_sum
from keyfold.operators.scan import add_buckets
from keyfold.sources.tables import read_table
from keyfold.sources.topic import behavior_events, read_topic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_message_is_parsed_once(spark, small_dir):
    events = behavior_events(read_topic(spark, small_dir, "behavior_topic"))
    assert len(re.findall(r"from_json\(", plan_of(events))) == 1


def test_bucketed_scan_shuffles_the_large_side_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = read_table(spark, small_dir, "tuple_feed")
        plan = rolling_sum(df, ["source", "word"], ["seq"], "weight", bucket_rows=50)._jdf.queryExecution()
        physical = plan.executedPlan().toString()
        assert "_kf_group" in physical
        assert "SortMergeJoin" in physical
        large = physical.split("SortMergeJoin")[1].split("Exchange hashpartitioning(_kf_group")[0]
        assert "Exchange" not in large.split("Window")[0]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(read_topic(spark, small_dir, "behavior_topic").select("partition", "offset"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "value" not in schema and "partition" in schema


def test_hot_key_is_split_across_ranges(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"k{i % 17}", 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq long, k string, v int")
    bucketed = add_buckets(df, ["seq"], 100)
    per_range = bucketed.where(F.col("k") == "hot").groupBy("_kf_bucket").count().collect()
    assert len(per_range) >= 20
    assert max(r["count"] for r in per_range) <= 50
    plain = rolling_sum(df, ["k"], ["seq"], "v")
    split = rolling_sum(df, ["k"], ["seq"], "v", bucket_rows=100)
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))
