"""Who uses what, and when: jobs over the valid behaviour messages, per user, day and hour.

Ids and behaviours compare exactly.  Times are epoch milliseconds of the event,
and days and hours are those of UTC.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.keyed_table import hour_of
from keyfold.operators.scan import previous
from keyfold.plans.behavior import TOPIC, VALID_BEHAVIOR_SQL
from keyfold.session import fresh_dir, materialize
from keyfold.sources.tables import TOPIC as TOPIC_SCHEMA
from keyfold.sources.topic import events_with_quarantine, read_topic, stream_topic, with_behavior

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def period_start(ts: Column, length_ms: int) -> Column:
    """First millisecond of the period that holds ``ts``, also before 1970; NULL where 64 bits cannot hold it."""
    return F.try_subtract(ts, F.pmod(ts, F.lit(length_ms)))


def behavior_daily_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day, the number of events and of each behaviour, by name."""
    events = events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "behavior_daily_funnel"))
    counts = events.groupBy("id", period_start(F.col("ts"), DAY_MS).alias("day_start"), "behavior").agg(
        F.count(F.lit(1)).alias("events")
    )
    return counts.groupBy("id", "day_start").agg(
        F.sum("events").alias("total"), F.array_sort(F.collect_list(F.struct("behavior", "events"))).alias("counts")
    ).select("id", "day_start", F.col("total").alias("events"), "counts")


def hourly_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: events, distinct users, and users never seen in an earlier hour.

    Events are first counted per user and hour, so a busy user weighs no more
    than one row an hour afterwards.
    """
    events = events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "hourly_reach"))
    per_user = events.groupBy("id", period_start(F.col("ts"), HOUR_MS).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.min("hour_start").over(Window.partitionBy("id"))
    marked = per_user.withColumn("is_new", (F.col("hour_start") == first).cast("bigint"))
    return marked.groupBy("hour_start").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("users"), F.sum("is_new").alias("new_users")
    )


#: How each column of the user profile merges.
PROFILE_MERGES = {"num": "sum", "first_ts": "min", "ts": "max", "behavior": "last", "page": "last"}
ARRIVAL = ("ts_order", "timestamp", "partition", "offset")


def merge_states(rows: DataFrame, keys: Sequence[str], merges: Mapping[str, str]) -> DataFrame:
    """One row per key, each column merged by the function named for it: sum, min, max or last.

    A ``last`` column is a struct of an order and a value, NULL for no value;
    the greatest order wins.  All four give the same result for any grouping of
    the rows, so merged rows can be merged again.
    """
    functions = {"sum": F.sum, "min": F.min, "max": F.max, "last": F.max}
    unknown = set(merges.values()) - set(functions)
    if unknown:
        raise ValueError(f"unknown merge functions: {sorted(unknown)}")
    return rows.groupBy(*keys).agg(*[functions[kind](column).alias(column) for column, kind in merges.items()])


def page_text(value: Column) -> Column:
    """The field ``page`` of a JSON object where it is a string, otherwise NULL."""
    page = F.from_json(value.cast("string"), "page variant")["page"]
    return F.when(F.schema_of_variant(page) == "STRING", F.try_variant_get(page, "$", "string"))


def user_profile_table(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One merged row per user, kept from the behaviour stream.

    Every micro-batch adds one merged row for each user it touches, under its
    batch id, so a replayed batch rewrites its own rows.  Reading the table
    merges a user's rows; no commit reads or rewrites those before it.
    """
    root = fresh_dir(spark, "user_profile_table")

    def commit(batch: DataFrame, batch_id: int) -> None:
        events = events_with_quarantine(batch, f"{root}/batches/{batch_id}", {"page": page_text(F.col("value"))})
        events = events.withColumn("ts_order", F.col("ts"))
        last = lambda c: F.when(F.col(c).isNotNull(), F.struct(*ARRIVAL, F.col(c).alias("value")))
        rows = events.select(
            "id", F.lit(1).cast("bigint").alias("num"), F.col("ts").alias("first_ts"), "ts",
            last("behavior").alias("behavior"), last("page").alias("page"),
        )
        merge_states(rows, ["id"], PROFILE_MERGES).write.mode("overwrite").parquet(f"{root}/table/batch={batch_id}")

    (
        stream_topic(spark, folder, TOPIC, max_files_per_trigger)
        .writeStream.foreachBatch(commit)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    merged = merge_states(spark.read.parquet(f"{root}/table"), ["id"], PROFILE_MERGES)
    return merged.select("id", "num", "first_ts", "ts", F.col("behavior.value").alias("behavior"), F.col("page.value").alias("page"))


def message_digest(key: Column, value: Column) -> Column:
    """SHA-256 of a record's key and value bytes; a NULL key differs from an empty one."""
    length = F.coalesce(F.octet_length(key).cast("string"), F.lit("null"))
    return F.unhex(F.sha2(F.concat(F.concat(length, F.lit(":")).cast("binary"), F.coalesce(key, F.lit(b"")), value), 256))


def deduplicate_stream(stream: DataFrame, root: str) -> DataFrame:
    """Copies a topic without producer retries and returns the copy.

    A retry repeats the key and value bytes of a smaller offset of its
    partition; records without a value are never retries.  Digests of the kept
    messages lie in a table next to the output, so a restarted job knows them.
    Each micro-batch writes under its own id and looks only at smaller ids.
    """
    spark = stream.sparkSession

    def copy(batch: DataFrame, batch_id: int) -> None:
        has_value = F.coalesce(F.octet_length("value") > 0, F.lit(False))
        first = (
            batch.where(has_value)
            .groupBy("partition", message_digest(F.col("key"), F.col("value")).alias("digest"))
            .agg(F.min("offset").alias("offset"))
        )
        if batch_id > 0:
            seen = spark.read.parquet(f"{root}/seen").where(F.col("batch") < batch_id)
            first = first.join(seen.select("partition", "digest"), ["partition", "digest"], "left_anti")
        first.write.mode("overwrite").parquet(f"{root}/seen/batch={batch_id}")
        kept = spark.read.schema(first.schema).parquet(f"{root}/seen/batch={batch_id}").select("partition", "offset")
        fresh = batch.where(has_value).join(kept, ["partition", "offset"], "left_semi")
        fresh.unionByName(batch.where(~has_value)).write.mode("overwrite").parquet(f"{root}/topic/batch={batch_id}")

    (
        stream.writeStream.foreachBatch(copy)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{root}/topic").select(*TOPIC_SCHEMA.names)


def topic_deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour topic without producer retries."""
    kept = deduplicate_stream(stream_topic(spark, folder, TOPIC), fresh_dir(spark, "topic_deduplicate"))
    return kept.select("partition", "offset", "key", "value")


#: How far a message may lie behind the broker's clock before it counts as delayed.
DELAY_MS = 2_000


def partition_health(topic: DataFrame) -> DataFrame:
    """``partition, hour_start, messages, invalid, retries, delayed, missing`` of a behaviour topic.

    Hours are those of the broker's clock.  A text's first delivery is one row of an
    aggregate, and what an hour holds beyond its first deliveries are retries, so a
    message that comes a million times needs no join.  Missing offsets are those
    skipped directly before a record.
    """
    has_value = F.coalesce(F.octet_length("value") > 0, F.lit(False))
    digest = F.when(has_value, message_digest(F.col("key"), F.col("value")))
    records = with_behavior(topic).select(
        "partition", "offset", hour_of(F.col("timestamp")).alias("hour_start"), digest.alias("digest"),
        F.col("_msg.reason").isNotNull().alias("invalid"),
        (F.col("_msg.reason").isNull() & (F.col("_msg.ts") < F.unix_millis("timestamp") - DELAY_MS)).alias("delayed"),
    )
    records = materialize(records, "topic_records")
    gap = F.when(F.col("has_prev"), F.col("offset") - F.col("before") - 1).otherwise(0)
    number, none = lambda flag: F.count(F.when(flag, 1)), F.lit(0).cast("long")
    hours = previous(records.drop("digest"), ["partition"], ["offset"], {"before": "offset"}).groupBy("partition", "hour_start").agg(
        F.count("*").alias("messages"), number(F.col("invalid")).alias("invalid"), none.alias("retries"),
        number(F.col("delayed")).alias("delayed"), F.sum(gap).alias("missing"),
    )
    texts = records.where("digest IS NOT NULL")
    copies = texts.groupBy("partition", "hour_start").agg(F.count("*").alias("retries"))
    first = texts.groupBy("partition", "digest").agg(F.min_by("hour_start", "offset").alias("hour_start"))
    first = first.groupBy("partition", "hour_start").agg((-F.count("*")).alias("retries"))
    retries = copies.union(first).select("partition", "hour_start", none.alias("messages"), none.alias("invalid"), "retries", none.alias("delayed"), none.alias("missing"))
    sums = [F.sum(c).alias(c) for c in ("messages", "invalid", "retries", "delayed", "missing")]
    return hours.unionByName(retries).groupBy("partition", "hour_start").agg(*sums)


def topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly report of lost, unusable, repeated and delayed messages per partition of the behaviour topic."""
    return partition_health(read_topic(spark, folder, TOPIC))


# Reference SQL (DuckDB).
TOPIC_HEALTH_SQL = VALID_BEHAVIOR_SQL + """
, r AS (
  SELECT t."partition", make_timestamp((epoch_us(t."timestamp") // 3600000000) * 3600000000) AS hour_start,
         e."offset" IS NULL AS invalid, e.ts < epoch_us(t."timestamp") // 1000 - 2000 AS delayed,
         octet_length(t.value) > 0 AND t."offset" > min(t."offset") OVER (PARTITION BY t."partition", t.key, t.value) AS retry,
         t."offset" - lag(t."offset") OVER (PARTITION BY t."partition" ORDER BY t."offset") - 1 AS missing
  FROM behavior_topic t LEFT JOIN events e ON e."partition" = t."partition" AND e."offset" = t."offset"
)
SELECT "partition", hour_start, count(*)::BIGINT AS messages, count(*) FILTER (WHERE invalid)::BIGINT AS invalid,
       count(*) FILTER (WHERE retry)::BIGINT AS retries, count(*) FILTER (WHERE delayed)::BIGINT AS delayed,
       coalesce(sum(missing), 0)::BIGINT AS missing
FROM r GROUP BY ALL
"""

DAILY_FUNNEL_SQL = VALID_BEHAVIOR_SQL + """
, c AS (
  SELECT id, ts - ((ts % 86400000) + 86400000) % 86400000 AS day_start, behavior, count(*)::BIGINT AS events
  FROM events GROUP BY ALL
)
SELECT id, day_start, sum(events)::BIGINT AS events,
       list({'behavior': behavior, 'events': events} ORDER BY behavior) AS counts
FROM c GROUP BY id, day_start
"""

HOURLY_REACH_SQL = VALID_BEHAVIOR_SQL + """
, h AS (SELECT id, ts - ((ts % 3600000) + 3600000) % 3600000 AS hour_start FROM events),
f AS (SELECT id, min(hour_start) AS first_hour FROM h GROUP BY id)
SELECT hour_start, count(*)::BIGINT AS events, count(DISTINCT h.id)::BIGINT AS users,
       count(DISTINCT CASE WHEN hour_start = first_hour THEN h.id END)::BIGINT AS new_users
FROM h JOIN f ON f.id = h.id GROUP BY hour_start
"""

USER_PROFILES_SQL = VALID_BEHAVIOR_SQL.replace('"timestamp", id, behavior,', '"timestamp", id, behavior, page,').replace(
    "FROM obj\n", ", CASE WHEN json_type(j, '$.page') = 'VARCHAR' THEN j->>'$.page' END AS page FROM obj\n"
) + """
SELECT id, count(*)::BIGINT AS num, min(ts) AS first_ts, max(ts) AS ts,
       max_by(behavior, (ts, "timestamp", "partition", "offset")) AS behavior,
       max_by(page, (ts, "timestamp", "partition", "offset")) FILTER (WHERE page IS NOT NULL) AS page
FROM events GROUP BY id
"""

FIRST_DELIVERIES_SQL = """
SELECT "partition", "offset", key, value FROM (
  SELECT *, min("offset") OVER (PARTITION BY "partition", key, value) AS first_offset FROM behavior_topic
) WHERE value IS NULL OR octet_length(value) = 0 OR "offset" = first_offset
"""
