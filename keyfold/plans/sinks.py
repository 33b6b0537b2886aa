"""Sink jobs: the running weight sums of the tuple feed delivered to every sink kind.

Every job renders the records of the running sum per (source, word) as
``(source,word,weight_sum)`` (``null`` for a NULL sum) and writes them to one
sink, then reads back what the sink received.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import render_tuple
from keyfold.plans.tuples import running_sums, tuples
from keyfold.session import fresh_dir
from keyfold.sinks.callbacks import LineWriter, deliver_each, lifecycle_lines
from keyfold.sinks.files import read_lines, write_csv, write_text_lines
from keyfold.sinks.topic import as_messages, publish, read_published, text_value

def received(record: dict) -> dict:
    """The callback of these jobs takes every record as it is."""
    return record


SUMS_SCHEMA = "seq bigint, source string, word string, weight_sum bigint"


def record_text(sums: DataFrame) -> F.Column:
    return render_tuple(F.col("source"), F.col("word"), F.col("weight_sum"))


def _sums(spark: SparkSession, folder: str) -> DataFrame:
    return running_sums(tuples(spark, folder))


def to_text_sink(sums: DataFrame, target: str, mode: str = "errorifexists") -> None:
    write_text_lines(sums, record_text(sums), target, mode)


def to_all_sinks(sums: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Delivers the same sum records to the text, CSV, topic, per-task and callback sinks.

    ``mode="overwrite"`` lets a replayed micro-batch rewrite folders the same
    job created for it earlier in the run.
    """
    to_text_sink(sums, f"{root}/text", mode)
    to_csv_sink(sums, f"{root}/csv", mode)
    to_message_sink(sums, f"{root}/topic", mode="overwrite" if mode == "overwrite" else "append")
    to_lifecycle_sink(sums, f"{root}/tasks", mode)
    deliver_each(sums, received, f"{root}/callback", mode)


def to_csv_sink(sums: DataFrame, target: str, mode: str = "errorifexists") -> None:
    write_csv(sums.select("source", "word", "weight_sum"), target, mode)


def to_message_sink(sums: DataFrame, target: str, servers: str | None = None, mode: str = "append") -> None:
    publish(as_messages(sums, text_value(record_text(sums)), "weight_sums"), target, servers, mode)


def to_lifecycle_sink(
    sums: DataFrame, target: str, mode: str = "errorifexists", make_writer: Callable[[], LineWriter] = LineWriter, epoch: int = 0
) -> None:
    lines = lifecycle_lines(sums.select(record_text(sums).alias("text")), "text", make_writer, epoch)
    lines.write.mode(mode).parquet(target)


def text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Running sums written as ``(source,word,sum)`` text lines, replacing the job's output folder."""
    target = fresh_dir(spark, "text_sink")
    to_text_sink(_sums(spark, folder), target, mode="overwrite")
    return read_lines(spark, target)


def csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Running sums written as header-less ``source,word,weight_sum`` CSV lines."""
    target = fresh_dir(spark, "csv_sink")
    to_csv_sink(_sums(spark, folder), target)
    return read_lines(spark, target)


def message_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Running sums published as key-less UTF-8 text messages."""
    target = fresh_dir(spark, "message_sink")
    to_message_sink(_sums(spark, folder), target)
    return read_published(spark, target).select("key", "value")


def lifecycle_sink(spark: SparkSession, folder: str) -> DataFrame:
    """A writer opened once per task writes ``<task>> <record>`` for each of its records."""
    target = fresh_dir(spark, "lifecycle_sink")
    to_lifecycle_sink(_sums(spark, folder), target)
    return spark.read.schema("task int, record string, line string").parquet(target)


def callback_sink(spark: SparkSession, folder: str) -> DataFrame:
    """A user callback invoked for every running-sum record (at least once)."""
    return deliver_each(_sums(spark, folder), received, fresh_dir(spark, "callback_sink"))


def multi_sink_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Computes the running sums once and delivers them to all five sinks.

    The sums are written once to a table in the shared work folder, which cuts
    the lineage (a lost executor does not recompute the scan) and lets every
    sink read the same rows.
    """
    root = fresh_dir(spark, "multi_sink_fanout")
    _sums(spark, folder).write.parquet(f"{root}/sums")
    sums = spark.read.schema(SUMS_SCHEMA).parquet(f"{root}/sums")
    to_all_sinks(sums, root)
    return sums
