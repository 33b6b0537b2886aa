"""Reading the keyed count table as a stream: its current rows first, then each later change once.

A table's changes are stored as rows ``op, commit, id, behavior, num, ts``; the rows
that it starts with are inserts without a commit.  A reader is a stream over those
files.  What is there when it first starts is the version it begins with, and every
later file is a change after that version, so nothing falls between the two.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.keyed_table import PRIMARY_KEY
from keyfold.streaming.batches import run_batches

CHANGE = "op string, commit timestamp, id string, behavior string, num bigint, ts bigint"


def current_rows(changes: DataFrame) -> DataFrame:
    """The table that the changes lead to, as inserts without a commit."""
    images = changes.where(F.col("op").isin("+I", "+U"))
    last = images.groupBy(*PRIMARY_KEY).agg(F.max_by(F.struct("num", "ts"), F.struct("commit")).alias("row"))
    return last.select(F.lit("+I").alias("op"), F.lit(None).cast("timestamp").alias("commit"), *PRIMARY_KEY, "row.num", "row.ts")


def follow_table(spark: SparkSession, changes: str, checkpoint: str, deliver: Callable[[DataFrame, int], None]) -> None:
    """Calls ``deliver(changes, number)`` for the current rows (number 0) and for all later changes that are there.

    Called again with the same checkpoint, it delivers what has been added since.
    A number that comes again after a stop holds the same rows.
    """
    stream = spark.readStream.schema(CHANGE).parquet(changes)
    run_batches(stream, lambda rows, number: deliver(rows if number else current_rows(rows), number), checkpoint)
