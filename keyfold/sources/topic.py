"""Topic sources.

A topic is read with Kafka's record columns (``topic, partition, offset,
timestamp, key, value``).  In production that is ``format("kafka")``; stored
topic dumps and tests use a folder of Parquet files with the same columns, read
in batch or as a file stream.  The decoding below only needs those columns, so
it is the same for both transports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.messages import decode_behavior, utf8_text
from keyfold.sources.tables import TOPIC, read_table, stream_table


def read_topic(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a stored topic."""
    return read_table(spark, folder, name)


def stream_topic(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of a stored topic from its earliest record."""
    return stream_table(spark, folder, name, max_files_per_trigger)


def kafka_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Stream of a live Kafka topic; needs the Kafka connector on the classpath."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
        .select(*[c.name for c in TOPIC.fields])
    )


def message_strings(topic: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``partition, offset, message``: each value as UTF-8 text, NULL kept NULL."""
    return topic.select(
        "partition", "offset", *(keep or []), utf8_text(F.col("value")).alias("message")
    )


def with_behavior(topic: DataFrame) -> DataFrame:
    """Adds the decoded ``_msg`` struct (id, behavior, ts, reason) to topic records."""
    return decode_behavior(topic, "value", "_msg")


def behavior_events(topic: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """Typed view of valid behaviour messages.

    Columns ``partition, offset, timestamp, id, behavior, ts``.  With
    ``on_error="fail"`` the first invalid message fails the job instead of
    being left out.
    """
    decoded = with_behavior(topic)
    if on_error == "fail":
        decoded = decoded.withColumn(
            "_msg",
            F.when(
                F.col("_msg.reason").isNull(), F.col("_msg")
            ).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit("invalid behaviour message at partition "),
                        F.col("partition").cast("string"),
                        F.lit(" offset "),
                        F.col("offset").cast("string"),
                        F.lit(": "),
                        F.col("_msg.reason"),
                    )
                )
            ),
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    return decoded.where(F.col("_msg.reason").isNull()).select(
        "partition",
        "offset",
        "timestamp",
        F.col("_msg.id").alias("id"),
        F.col("_msg.behavior").alias("behavior"),
        F.col("_msg.ts").alias("ts"),
    )


def behavior_rejects(topic: DataFrame) -> DataFrame:
    """Quarantine rows: ``partition, offset, value, reason`` of invalid messages."""
    return (
        with_behavior(topic)
        .where(F.col("_msg.reason").isNotNull())
        .select("partition", "offset", "value", F.col("_msg.reason").alias("reason"))
    )


def events_with_quarantine(topic: DataFrame, root: str, extra: dict[str, Column] | None = None) -> DataFrame:
    """Valid events; invalid messages are written to ``root/quarantine``.

    The messages are decoded once into ``root/decoded``, which both read.  The
    raw value is kept for invalid messages only.  ``extra`` adds columns of the
    record to the events.  A replayed micro-batch rewrites its own ``root``.
    """
    rejected = F.col("_msg.reason").isNotNull()
    with_behavior(topic).select(
        "partition", "offset", "timestamp", "_msg.*", F.when(rejected, F.col("value")).alias("value"),
        *[column.alias(name) for name, column in (extra or {}).items()],
    ).write.mode("overwrite").parquet(f"{root}/decoded")
    decoded = topic.sparkSession.read.parquet(f"{root}/decoded")
    decoded.where("reason IS NOT NULL").select("partition", "offset", "value", "reason").write.mode(
        "overwrite"
    ).parquet(f"{root}/quarantine")
    return decoded.where("reason IS NULL").drop("reason", "value")


def split_behavior(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid events and quarantine rows from one decode of the topic."""
    decoded = with_behavior(topic)
    valid = decoded.where(F.col("_msg.reason").isNull()).select(
        "partition",
        "offset",
        "timestamp",
        F.col("_msg.id").alias("id"),
        F.col("_msg.behavior").alias("behavior"),
        F.col("_msg.ts").alias("ts"),
    )
    rejected = decoded.where(F.col("_msg.reason").isNotNull()).select(
        "partition", "offset", "value", F.col("_msg.reason").alias("reason")
    )
    return valid, rejected
