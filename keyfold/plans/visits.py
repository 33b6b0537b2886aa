"""Visit-log protobuf jobs: export rows as messages, ingest messages as rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.proto import REQUEST, TIME_RANGE, decode_batches, with_request_bytes, with_time_range_bytes
from keyfold.operators.scan import running
from keyfold.session import fresh_dir, materialize
from keyfold.sinks.topic import as_messages, publish
from keyfold.sources.tables import read_table, stream_table

TOPIC = "visit_topic"
ROWS = "visit_rows"
DECODED_COLUMNS = (
    "valid boolean, request_id string, "
    "visit_time_range struct<start_time:bigint,end_time:bigint>, error string"
)


def decode_visits(records: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decodes binary visit-log messages: ``keep..., valid, request_id, visit_time_range, error``."""
    keep = list(keep if keep is not None else ["partition", "offset"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.select(*keep).schema.fields)
    out_schema = f"{schema}, {DECODED_COLUMNS}" if schema else DECODED_COLUMNS
    return records.select(*dict.fromkeys([*keep, value_col])).mapInArrow(
        lambda it: decode_batches(it, value_col, keep), out_schema
    )


def encode_visits(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(payloads, rejected)``: encoded messages per visit, and rows with NULL request_id."""
    valid = rows.where(F.col("request_id").isNotNull())
    encoded = with_request_bytes(valid, "request_id", "visit_time_range").select("visit_id", "payload")
    rejected = rows.where(F.col("request_id").isNull())
    return encoded, rejected


def protobuf_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Decodes every visit-log message; invalid ones are written to the quarantine with their error."""
    decoded = decode_visits(read_table(spark, folder, TOPIC))
    target = fresh_dir(spark, "protobuf_ingest")
    decoded.write.parquet(f"{target}/decoded")
    out = spark.read.parquet(f"{target}/decoded")
    out.where(~F.col("valid")).write.parquet(f"{target}/quarantine")
    return out


def protobuf_export(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes visit rows as messages and publishes them as topic values."""
    payloads, rejected = encode_visits(read_table(spark, folder, ROWS))
    target = fresh_dir(spark, "protobuf_export")
    rejected.write.parquet(f"{target}/rejected")
    payloads.write.parquet(f"{target}/payloads")
    out = spark.read.parquet(f"{target}/payloads")
    publish(as_messages(out, F.col("payload"), "visit_log"), f"{target}/topic")
    return out


def protobuf_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes visit rows and decodes them again."""
    payloads, _ = encode_visits(read_table(spark, folder, ROWS))
    decoded = decode_visits(payloads, "payload", ["visit_id"])
    return decoded.select("visit_id", "request_id", "visit_time_range")


def streaming_visit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the visit topic; valid visits go to a table, invalid messages to a quarantine.

    Each micro-batch writes both under its batch id, so a replayed batch
    rewrites the same files; offsets are in the checkpoint.
    """
    root = fresh_dir(spark, "streaming_visit_ingest")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_visits(batch, "value", ["partition", "offset", "value"]).persist()
        try:
            decoded.where("valid").select("partition", "offset", "request_id", "visit_time_range").write.mode(
                "overwrite"
            ).parquet(f"{root}/visits/batch={batch_id}")
            decoded.where("NOT valid").select("partition", "offset", "value", "error").write.mode(
                "overwrite"
            ).parquet(f"{root}/quarantine/batch={batch_id}")
        finally:
            decoded.unpersist()

    (
        stream_table(spark, folder, TOPIC)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(
        "partition int, offset bigint, request_id string, visit_time_range struct<start_time:bigint,end_time:bigint>"
    ).parquet(f"{root}/visits").select("partition", "offset", "request_id", "visit_time_range")


def encode_messages(rows: DataFrame, message: str) -> DataFrame:
    """``visit_id, payload`` for each row that holds a message of the type named ``message``."""
    if message == REQUEST:
        return encode_visits(rows)[0]
    if message == TIME_RANGE:
        present = rows.where(F.col("visit_time_range").isNotNull())
        return with_time_range_bytes(present, "visit_time_range").select("visit_id", "payload")
    raise ValueError(f"unknown message type {message!r}; known are {REQUEST} and {TIME_RANGE}")


def named_message_export(spark: SparkSession, folder: str, message: str = TIME_RANGE) -> DataFrame:
    """Encodes visit rows as messages of the named type and publishes them as topic values."""
    payloads = materialize(encode_messages(read_table(spark, folder, ROWS), message), "message_payloads")
    publish(as_messages(payloads, F.col("payload"), message), fresh_dir(spark, "named_message_export"))
    return payloads


def visit_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Duration of each logged visit, with the number and total time of its request id's visits.

    Invalid messages go to a quarantine with their error; valid ones without
    both bounds in order are set aside.  Totals are aggregated per request id
    and joined back, so no task holds all visits of one id.
    """
    decoded = materialize(decode_visits(read_table(spark, folder, TOPIC)), "decoded_visits")
    target = fresh_dir(spark, "visit_durations")
    decoded.where("NOT valid").select("partition", "offset", "error").write.parquet(f"{target}/quarantine")
    start, end = F.col("visit_time_range.start_time"), F.col("visit_time_range.end_time")
    timed = decoded.where("valid").withColumn("duration_ms", F.when(end >= start, F.try_subtract(end, start)))
    timed.where("duration_ms IS NULL").drop("valid", "error", "duration_ms").write.parquet(f"{target}/without_range")
    visits = timed.where("duration_ms IS NOT NULL").select("partition", "offset", "request_id", "duration_ms")
    totals = visits.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("visits"), F.sum(F.col("duration_ms").cast("decimal(20,0)")).cast("decimal(38,0)").alias("total_ms")
    )
    return visits.join(totals, "request_id").select("partition", "offset", "request_id", "duration_ms", "visits", "total_ms")


HOUR_MS = 3_600_000


def open_visits(visits: DataFrame) -> DataFrame:
    """``hour, started, peak, peak_ts`` for each UTC hour in which one of the visits ``(start, end)`` starts.

    A visit is open from its start to its end, both included.  Starts and ends are
    added up per millisecond, so the running number of open visits is a scan over
    moments, spread over ranges of time.  The first moment of each hour is added
    with no change, as the peak can be what earlier hours left open.
    """
    def changes(at: Column, opened: int, started: int) -> Column:
        return F.struct(at.alias("at"), F.lit(opened).cast("long").alias("opened"), F.lit(started).cast("long").alias("started"))

    start = F.col("start")
    # Visits that last to the end of 64-bit time never close, and the first hour of that time has no first moment.
    moments = F.array(changes(start, 1, 1), changes(F.try_add(F.col("end"), F.lit(1)), -1, 0), changes(F.try_subtract(start, F.pmod(start, F.lit(HOUR_MS))), 0, 0))
    moments = visits.select(F.inline(moments)).where("at IS NOT NULL").groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("started").alias("started"))
    levels = running(materialize(moments, "visit_moments"), [], ["at"], {"level": ("sum", "opened")})
    hour = F.expr(f"at div {HOUR_MS}") - F.when(F.col("at") % HOUR_MS < 0, 1).otherwise(0)
    peak = F.max(F.struct("level", F.bitwise_not("at").alias("back")))
    hours = levels.groupBy(hour.alias("hour")).agg(F.sum("started").alias("started"), peak.alias("peak")).where("started > 0")
    return hours.select("hour", "started", F.col("peak.level").alias("peak"), F.bitwise_not("peak.back").alias("peak_ts"))


def visit_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity report: per hour, how many visits started and how many were open at the busiest moment.

    Invalid messages and visits without both bounds in order are left out;
    redelivered visits count once.
    """
    visit = decode_visits(read_table(spark, folder, TOPIC)).where("valid").select("request_id", "visit_time_range.*")
    usable = F.try_subtract(F.col("end_time"), F.col("start_time")) >= 0
    return open_visits(visit.where(usable).distinct().select(F.col("start_time").alias("start"), F.col("end_time").alias("end")))


# Reference SQL (DuckDB): every visit with a request id returns unchanged.
ROUNDTRIP_ROWS_SQL = """
SELECT visit_id, request_id, visit_time_range FROM visit_rows WHERE request_id IS NOT NULL
"""
