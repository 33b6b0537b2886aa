"""Topic sinks: JSON and text messages.

A published message is a row with Kafka's producer columns ``key`` and
``value`` (binary) plus ``topic``.  ``publish`` hands such rows to
``format("kafka")`` when servers are given, and otherwise appends them to a
stored topic folder of Parquet files with the same columns, which is what
offline jobs and tests read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Null fields are written out as JSON null instead of being left out.
JSON_WITH_NULLS = {"ignoreNullFields": "false"}


def json_value(columns: Sequence[str]) -> Column:
    """UTF-8 JSON object of ``columns`` in that order, NULLs written as null."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_WITH_NULLS), "UTF-8")


def text_value(text: Column) -> Column:
    return F.encode(text, "UTF-8")


def as_messages(df: DataFrame, value: Column, topic: str, key: Column | None = None) -> DataFrame:
    return df.select(
        (key if key is not None else F.lit(None).cast("binary")).alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(messages: DataFrame, target: str, servers: str | None = None, mode: str = "append") -> None:
    """Write message rows to a Kafka topic, or append them to a stored topic folder."""
    if servers:
        messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        messages.write.mode(mode).parquet(target)


def read_published(spark, target: str) -> DataFrame:
    return spark.read.schema("key binary, value binary, topic string").parquet(target)
