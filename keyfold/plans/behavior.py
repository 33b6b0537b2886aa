"""Jobs over the behaviour topic and the keyed count table.

Each job takes a SparkSession and the folder holding the tables
(``behavior_topic``, ``behavior_snapshot``) and returns its result as a
DataFrame.  Jobs that write tables or topics put them in a fresh folder under
the session's shared work root and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators import keyed_table as kt
from keyfold.session import fresh_dir, materialize
from keyfold.sinks.topic import as_messages, json_value, publish, read_published
from keyfold.sources.tables import KEY_TABLE, read_table, stream_table
from keyfold.sources.topic import (
    behavior_events,
    behavior_rejects,
    events_with_quarantine,
    message_strings,
    read_topic,
    split_behavior,
    stream_topic,
)
from keyfold.streaming.batches import run_batches
from keyfold.streaming.table_changes import CHANGE, follow_table

TOPIC = "behavior_topic"
SNAPSHOT = "behavior_snapshot"
OUTPUT_FIELDS = ("id", "behavior", "num", "ts")
OUTPUT_SCHEMA = T.StructType(
    [T.StructField(c, KEY_TABLE[c].dataType) for c in OUTPUT_FIELDS]
)


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return behavior_events(read_topic(spark, folder, TOPIC))


def commit_counts(batch: DataFrame, number: int, root: str) -> None:
    """Adds the valid events of one micro-batch to the count table under ``root``.

    The batch writes one merged row for each key it touches under its number, and
    its invalid messages to a quarantine; a repeated batch writes both anew.  No
    commit reads or rewrites the rows before it.
    """
    events = events_with_quarantine(batch, f"{root}/batches/{number}")
    kt.batch_delta(kt.reject_bad_keys(events)).write.mode("overwrite").parquet(f"{root}/table/batch={number}")


def count_events(topic: DataFrame, root: str) -> DataFrame:
    """Runs the count job over what a topic stream holds, and reads the table by merging each key's rows.

    Called again with the same ``root``, the job goes on after the offsets it has read.
    """
    run_batches(topic, lambda batch, number: commit_counts(batch, number, root), f"{root}/checkpoint")
    return kt.merged(topic.sparkSession.read.schema(KEY_TABLE).parquet(f"{root}/table"))


def behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: the key table built by streaming the topic from its earliest offset."""
    return count_events(stream_topic(spark, folder, TOPIC), fresh_dir(spark, "behavior_counts"))


def streaming_behavior_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Native streaming aggregate in update mode: each batch emits the keys it touched.

    The emitted rows are appended per batch id (rewritten in place on replay);
    the result is each key's last emitted row.  Invalid messages go to a
    quarantine table through a second stream on the same topic.
    """
    root = fresh_dir(spark, "streaming_behavior_counts")
    (
        behavior_rejects(stream_topic(spark, folder, TOPIC))
        .writeStream.format("parquet")
        .option("path", f"{root}/quarantine")
        .option("checkpointLocation", f"{root}/quarantine_checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    valid = behavior_events(stream_topic(spark, folder, TOPIC))
    agg = valid.groupBy("id", "behavior").agg(
        F.count(F.lit(1)).alias("num"), F.max("ts").alias("ts")
    )

    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{root}/updates/batch_id={batch_id}"
        )

    (
        agg.writeStream.outputMode("update")
        .foreachBatch(write_updates)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    updates = spark.read.parquet(f"{root}/updates")
    last = F.max_by(F.struct("num", "ts"), "batch_id")
    return updates.groupBy("id", "behavior").agg(last.alias("r")).select(
        "id", "behavior", "r.num", "r.ts"
    )


def topic_json_source(spark: SparkSession, folder: str) -> DataFrame:
    """Typed view of valid behaviour messages: partition, offset, id, behavior, ts.

    Invalid messages are written to a quarantine table.
    """
    events = events_with_quarantine(read_topic(spark, folder, TOPIC), fresh_dir(spark, "topic_json_source"))
    return events.select("partition", "offset", "id", "behavior", "ts")


def json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the behaviour source rejects, with partition, offset, raw value and reason.

    The rows are written to a quarantine table, which is returned.
    """
    target = fresh_dir(spark, "json_quarantine")
    behavior_rejects(read_topic(spark, folder, TOPIC)).write.parquet(target)
    return spark.read.schema("partition int, offset bigint, value binary, reason string").parquet(target)


def topic_string_source(spark: SparkSession, folder: str) -> DataFrame:
    """Message values as text, read as a stream into a table (offsets kept in the checkpoint)."""
    root = fresh_dir(spark, "topic_string_source")
    (
        message_strings(stream_topic(spark, folder, TOPIC))
        .writeStream.format("parquet")
        .option("path", f"{root}/messages")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema("partition int, offset bigint, message string").parquet(f"{root}/messages")


SQL_PROJECT = (
    "SELECT partition, offset, id, behavior, CAST(1 AS BIGINT) AS num, ts FROM {view}"
)


def sql_project_view(spark: SparkSession, typed_view: DataFrame) -> DataFrame:
    """Runs the projection statement over a batch or streaming typed view."""
    view = f"behavior_events_{uuid.uuid4().hex[:8]}"
    typed_view.createOrReplaceTempView(view)
    return spark.sql(SQL_PROJECT.format(view=view))


def sql_project(spark: SparkSession, folder: str) -> DataFrame:
    """SQL projection over the typed view adding ``num`` as the BIGINT literal one."""
    return sql_project_view(spark, _events(spark, folder))


def topic_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages republished as ``{id, behavior, num: 1, ts}`` JSON on another topic.

    Runs as a stream; every micro-batch writes its JSON messages and its
    quarantine under the batch id, so a replayed batch rewrites the same files.
    The returned rows are the published messages parsed back into typed columns.
    """
    root = fresh_dir(spark, "topic_etl")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = split_behavior(batch)
        rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
        out = valid.select("id", "behavior", F.lit(1).cast("bigint").alias("num"), "ts")
        publish(as_messages(out, json_value(OUTPUT_FIELDS), "behavior_counts_out"),
                f"{root}/output_topic/batch={batch_id}", mode="overwrite")

    (
        stream_topic(spark, folder, TOPIC)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return _typed_messages(read_published(spark, f"{root}/output_topic"))


def _typed_messages(messages: DataFrame) -> DataFrame:
    parsed = F.from_json(F.col("value").cast("string"), OUTPUT_SCHEMA)
    return messages.select(parsed.alias("m")).select("m.*")


def aggregate_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All valid events merged into the snapshot table; the merged table is written."""
    merged = kt.upsert_events(read_table(spark, folder, SNAPSHOT), _events(spark, folder))
    target = fresh_dir(spark, "aggregate_upsert")
    merged.write.parquet(target)
    return spark.read.schema(KEY_TABLE).parquet(target)


def sequence_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge ordered by the sequence field ``ts``: counts add, ``ts`` keeps its maximum.

    Commit boundaries and arrival order cannot change the result, so the hourly
    commits collapse into one grouped aggregate; each row stores its winning ts.
    """
    return kt.upsert_events(kt.empty_table(spark), _events(spark, folder))


def table_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of committing every valid event at once onto the snapshot.

    The new table is written next to its change log, both from one merge.
    """
    delta = kt.batch_delta(kt.reject_bad_keys(_events(spark, folder)))
    committed = materialize(kt.commit_with_changes(read_table(spark, folder, SNAPSHOT), delta), "committed_events")
    target = fresh_dir(spark, "table_changelog")
    committed.drop("changes").write.parquet(f"{target}/table")
    kt.changes_of(committed).write.parquet(f"{target}/changes")
    return spark.read.parquet(f"{target}/changes")


def multi_commit_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of committing valid events hour by hour of broker time.

    The changes are written as a table in which every row carries its commit
    (the hour start), which is the table version it belongs to.
    """
    changes = kt.per_commit_changelog(
        read_table(spark, folder, SNAPSHOT), _events(spark, folder), kt.hour_of(F.col("timestamp"))
    )
    target = fresh_dir(spark, "multi_commit_changelog")
    changes.write.parquet(target)
    return spark.read.schema(
        "commit timestamp, op string, id string, behavior string, num bigint, ts bigint"
    ).parquet(target)


def follow_hourly_commits(spark: SparkSession, folder: str, root: str, deliver: Callable[[DataFrame, int], None]) -> None:
    """Delivers the snapshot to a reader of the table, then commits the topic hour by hour and delivers the changes."""
    snapshot = read_table(spark, folder, SNAPSHOT)
    start = snapshot.select(F.lit("+I").alias("op"), F.lit(None).cast("timestamp").alias("commit"), *OUTPUT_FIELDS)
    start.write.mode("append").parquet(f"{root}/changes")
    follow_table(spark, f"{root}/changes", f"{root}/checkpoint", deliver)
    later = kt.per_commit_changelog(snapshot, _events(spark, folder), kt.hour_of(F.col("timestamp")))
    later.select("op", "commit", *OUTPUT_FIELDS).write.mode("append").parquet(f"{root}/changes")
    follow_table(spark, f"{root}/changes", f"{root}/checkpoint", deliver)


def table_stream_read(spark: SparkSession, folder: str) -> DataFrame:
    """The table read as a stream: snapshot rows as +I, then each hourly commit's changes."""
    root = fresh_dir(spark, "table_stream_read")
    follow_hourly_commits(spark, folder, root, lambda rows, number: rows.write.mode("overwrite").parquet(f"{root}/read/batch={number}"))
    return spark.read.schema(CHANGE).parquet(f"{root}/read").drop("batch")


def changes_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the table as it changes: current rows, then each commit's new images."""
    root = fresh_dir(spark, "changes_to_topic")

    def publish_images(changes: DataFrame, number: int) -> None:
        images = changes.where(F.col("op").isin("+I", "+U"))
        publish(as_messages(images, json_value(OUTPUT_FIELDS), "behavior_changes"), f"{root}/topic/batch={number}", mode="overwrite")

    follow_hourly_commits(spark, folder, root, publish_images)
    return _typed_messages(read_published(spark, f"{root}/topic"))


def activity_levels(spark: SparkSession, folder: str) -> DataFrame:
    """How many users did each behaviour once, twice and so on, kept current from the table's changes.

    A new image of a key puts its user on a level, and the image before it takes
    the user off.  Each batch of changes writes what it adds to each level; reading
    the report adds up a level's rows.
    """
    root = fresh_dir(spark, "activity_levels")

    def move_users(changes: DataFrame, number: int) -> None:
        moved = F.sum(F.when(F.col("op") == "-U", -1).otherwise(1)).alias("users")
        changes.groupBy("behavior", "num").agg(moved).where("users <> 0").write.mode("overwrite").parquet(f"{root}/levels/batch={number}")

    follow_hourly_commits(spark, folder, root, move_users)
    levels = spark.read.schema("behavior string, num bigint, users bigint").parquet(f"{root}/levels")
    return levels.groupBy("behavior", "num").agg(F.sum("users").alias("users")).where("users > 0")


def topic_json_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Key table rows appended as JSON messages with nulls written out."""
    snapshot = read_table(spark, folder, SNAPSHOT)
    target = fresh_dir(spark, "topic_json_sink")
    publish(
        as_messages(snapshot, json_value(OUTPUT_FIELDS), "behavior_table"),
        target,
    )
    msgs = read_published(spark, target)
    parsed = F.from_json(F.col("value").cast("string"), OUTPUT_SCHEMA)
    return msgs.select(parsed.alias("m"), F.col("value").cast("string").alias("value")).select(
        "m.id", "m.behavior", "value"
    )


def insert_into(source: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Rows of ``source`` paired with the target's columns by position and cast.

    A different column count or a type pair Spark cannot cast is rejected
    before any row is written.
    """
    if len(source.columns) != len(target_schema.fields):
        raise ValueError(
            f"insert has {len(source.columns)} columns, target has {len(target_schema.fields)}"
        )
    casts = [F.col(f"`{name}`").cast(field.dataType).alias(field.name) for name, field in zip(source.columns, target_schema.fields)]
    try:
        return source.select(*casts)
    except AnalysisException as error:
        if not error.getCondition().startswith("DATATYPE_MISMATCH.CAST"):
            raise
        raise TypeError(f"cannot insert a column into another type: {error}") from error


def insert_select(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous ``INSERT INTO target SELECT * FROM table``: columns pair by position."""
    root = fresh_dir(spark, "insert_select")
    target = f"{root}/target"
    source = stream_table(spark, folder, SNAPSHOT)
    (
        insert_into(source, KEY_TABLE)
        .writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(KEY_TABLE).parquet(target)


ARRIVAL = ["timestamp", "partition", "offset"]
SESSION_GAP_MS = 5_000


def behavior_sessions(spark: SparkSession, folder: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Per user, sessions of valid events on event time, with the count per behaviour.

    Events of an id sorted by ``ts`` share a session while consecutive times
    are at most ``gap_ms`` apart; a session spans ``[first, last + gap)``.
    """
    from keyfold.operators.windows import sessions

    events = materialize(_events(spark, folder), "behavior_sessions_events")
    s = sessions(events, ["id"], "ts", ["partition", "offset"], gap_ms)
    per = s.groupBy("id", "session_start", "behavior").agg(F.count(F.lit(1)).alias("events"), F.max("ts").alias("last"))
    last = F.max("last").over(Window.partitionBy("id", "session_start"))
    # An end beyond 64 bits is NULL.
    return per.select("id", "session_start", F.try_add(last, F.lit(gap_ms)).alias("session_end"), "behavior", "events")


def behavior_sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Final sliding-window counts per behaviour on event time with 2 s delay and 2 s lateness.

    Pairs dropped for lateness are not counted; messages dropped from every
    window are written to a side output.
    """
    from keyfold.operators import event_time as et

    events = materialize(_events(spark, folder), "behavior_sliding_events")
    pairs = et.classified_pairs(events, ARRIVAL, F.col("ts"), 2_001, 10_000, 5_000, 2_000)
    pairs = materialize(pairs.drop("id", "w_after_ms"), "behavior_sliding_pairs")
    target = fresh_dir(spark, "behavior_sliding_counts")
    et.side_output(pairs, ["behavior"], ARRIVAL, 2_000).write.parquet(f"{target}/side_output")
    counts = et.final_counts(pairs, ["behavior"], [et.ON_TIME, et.LATE])
    return counts.select(
        "behavior", F.col("window_start_ms").alias("window_start"), F.col("window_end_ms").alias("window_end"), "count"
    )


# Reference SQL (DuckDB) for the valid behaviour messages, stated independently
# of the Spark decoder: strict JSON object, UTF-8, non-null id and behavior,
# integer or signed-digit-string ts.
VALID_BEHAVIOR_SQL = """
WITH msg AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS txt FROM behavior_topic
), obj AS (
  SELECT *, txt::JSON AS j FROM msg
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
), fields AS (
  SELECT "partition", "offset", "timestamp",
         json_type(j, '$.id') AS id_t, j->>'$.id' AS id,
         json_type(j, '$.behavior') AS b_t, j->>'$.behavior' AS behavior,
         json_type(j, '$.ts') AS ts_t, j->>'$.ts' AS ts_txt
  FROM obj
), valid AS (
  SELECT "partition", "offset", "timestamp", id, behavior,
         CASE WHEN ts_t IN ('BIGINT', 'UBIGINT') THEN try_cast(ts_txt AS BIGINT)
              WHEN ts_t = 'VARCHAR' AND regexp_full_match(ts_txt, '[+-]?[0-9]+') THEN try_cast(ts_txt AS BIGINT)
         END AS ts
  FROM fields
  WHERE id_t IS NOT NULL AND id_t <> 'NULL' AND b_t IS NOT NULL AND b_t <> 'NULL'
), events AS (
  SELECT * FROM valid WHERE ts IS NOT NULL
)
"""

KEY_COUNTS_SQL = VALID_BEHAVIOR_SQL + """
SELECT id, behavior, count(*)::BIGINT AS num, max(ts) AS ts FROM events GROUP BY id, behavior
"""

TYPED_EVENTS_SQL = VALID_BEHAVIOR_SQL + """
SELECT "partition", "offset", id, behavior, ts FROM events
"""

PROJECTED_EVENTS_SQL = VALID_BEHAVIOR_SQL + """
SELECT "partition", "offset", id, behavior, 1::BIGINT AS num, ts FROM events
"""

OUTPUT_MESSAGES_SQL = VALID_BEHAVIOR_SQL + """
SELECT id, behavior, 1::BIGINT AS num, ts FROM events
"""

MERGED_TABLE_SQL = VALID_BEHAVIOR_SQL + """
, delta AS (SELECT id, behavior, count(*) AS n, max(ts) AS mts FROM events GROUP BY id, behavior)
SELECT coalesce(s.id, d.id) AS id, coalesce(s.behavior, d.behavior) AS behavior,
       (coalesce(s.num, 0) + coalesce(d.n, 0))::BIGINT AS num, greatest(s.ts, d.mts) AS ts
FROM behavior_snapshot s FULL OUTER JOIN delta d ON s.id = d.id AND s.behavior = d.behavior
"""

ACTIVITY_LEVELS_SQL = "SELECT behavior, num, count(*)::BIGINT AS users FROM (" + MERGED_TABLE_SQL + ") GROUP BY behavior, num"

ONE_COMMIT_CHANGES_SQL = VALID_BEHAVIOR_SQL + """
, delta AS (SELECT id, behavior, count(*) AS n, max(ts) AS mts FROM events GROUP BY id, behavior)
SELECT '+I' AS op, d.id, d.behavior, d.n::BIGINT AS num, d.mts AS ts
FROM delta d ANTI JOIN behavior_snapshot s ON s.id = d.id AND s.behavior = d.behavior
UNION ALL
SELECT '-U', s.id, s.behavior, s.num, s.ts
FROM delta d JOIN behavior_snapshot s ON s.id = d.id AND s.behavior = d.behavior
UNION ALL
SELECT '+U', s.id, s.behavior, (s.num + d.n)::BIGINT, greatest(s.ts, d.mts)
FROM delta d JOIN behavior_snapshot s ON s.id = d.id AND s.behavior = d.behavior
"""

_HOURLY_SQL = VALID_BEHAVIOR_SQL + """
, per AS (
  SELECT id, behavior,
         make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
         count(*) AS n, max(ts) AS mts
  FROM events GROUP BY ALL
), cum AS (
  SELECT *, sum(n) OVER w AS cum_n, max(mts) OVER w AS cum_ts,
         max(mts) OVER (PARTITION BY id, behavior ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ts
  FROM per WINDOW w AS (PARTITION BY id, behavior ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), j AS (
  SELECT c.*, s.num AS s_num, s.ts AS s_ts FROM cum c
  LEFT JOIN behavior_snapshot s ON s.id = c.id AND s.behavior = c.behavior
), changes AS (
  SELECT hour AS "commit", '+I' AS op, id, behavior, cum_n::BIGINT AS num, cum_ts AS ts
  FROM j WHERE s_num IS NULL AND cum_n = n
  UNION ALL
  SELECT hour, '-U', id, behavior, (coalesce(s_num, 0) + cum_n - n)::BIGINT, greatest(s_ts, prev_ts)
  FROM j WHERE s_num IS NOT NULL OR cum_n > n
  UNION ALL
  SELECT hour, '+U', id, behavior, (coalesce(s_num, 0) + cum_n)::BIGINT, greatest(s_ts, cum_ts)
  FROM j WHERE s_num IS NOT NULL OR cum_n > n
)
"""

HOURLY_CHANGES_SQL = _HOURLY_SQL + """
SELECT "commit", op, id, behavior, num, ts FROM changes
"""

TABLE_CHANGE_STREAM_SQL = _HOURLY_SQL + """
SELECT '+I' AS op, NULL::TIMESTAMP AS "commit", id, behavior, num, ts FROM behavior_snapshot
UNION ALL
SELECT op, "commit", id, behavior, num, ts FROM changes
"""

PUBLISHED_CHANGES_SQL = _HOURLY_SQL + """
SELECT id, behavior, num, ts FROM behavior_snapshot
UNION ALL
SELECT id, behavior, num, ts FROM changes WHERE op IN ('+I', '+U')
"""

SNAPSHOT_ROWS_SQL = """
SELECT id, behavior, num, ts FROM behavior_snapshot
"""

BEHAVIOR_SESSIONS_SQL = VALID_BEHAVIOR_SQL + """
, g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts, "partition", "offset") IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, "partition", "offset") > 5000
            THEN 1 ELSE 0 END AS brk
  FROM events
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
), b AS (
  SELECT *, min(ts) OVER (PARTITION BY id, sid) AS session_start,
         max(ts) OVER (PARTITION BY id, sid) + 5000 AS session_end FROM s
)
SELECT id, session_start, session_end, behavior, count(*)::BIGINT AS events FROM b GROUP BY ALL
"""

BEHAVIOR_SLIDING_COUNTS_SQL = VALID_BEHAVIOR_SQL + """
, w AS (
  SELECT *, max(ts) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm
  FROM events
), p AS (
  SELECT behavior, wm, (ts // 5000) * 5000 - k * 5000 AS window_start FROM w, range(0, 2) AS r(k)
)
SELECT behavior, window_start, window_start + 10000 AS window_end, count(*)::BIGINT AS count
FROM p WHERE wm IS NULL OR window_start + 10000 - 1 + 2000 > wm
GROUP BY ALL
"""
