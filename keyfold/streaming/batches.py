"""Streams run as a row of micro-batches, and rows carried from one batch to the next.

Spark keeps the offsets and the number of each micro-batch in the checkpoint and
repeats a batch, with the same rows and number, when a job stopped in the middle of
it.  Everything a batch writes therefore lies under its number and is written anew
by a repetition, so each record counts once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a micro-batch's rows for each task of its shuffles.
TASK_BYTES = 64_000_000


def run_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Calls ``step(rows, number)`` for the micro-batches of all input that is there, then stops."""
    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def spread_shuffles(batch: DataFrame, least: int) -> None:
    """Lets the shuffles of a micro-batch have as many tasks as its size asks for, at least ``least``.

    Spark deals every shuffle of a session out to a fixed number of tasks, so that
    each would read more the larger the batch is.  The setting is changed in the
    stream's own session only.
    """
    sized = [F.coalesce(F.octet_length(f.name), F.lit(0)) if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8) for f in batch.schema]
    total = batch.agg(F.sum(sum(sized, F.lit(0)).cast("long"))).first()[0] or 0
    batch.sparkSession.conf.set("spark.sql.shuffle.partitions", max(least, math.ceil(total / TASK_BYTES)))


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Rows of a micro-batch that several passes share.  They are held on disk, so they take no memory from tasks."""
    rows = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


class Carried:
    """Rows that each micro-batch leaves for the next one, in a folder of the job's own.

    Only the newest two sets are kept: a repeated batch reads the one before it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.written = spark, folder, set()

    def before(self, number: int, session: SparkSession | None = None) -> DataFrame | None:
        """What the batch before ``number`` left, read in ``session`` if given; None for the first one."""
        return (session or self.spark).read.parquet(f"{self.folder}/batch={number - 1}") if number else None

    def keep(self, number: int, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/batch={number}")
        self.written.add(number)
        if number - 2 in self.written:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/batch={number - 2}")
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
            self.written.remove(number - 2)
