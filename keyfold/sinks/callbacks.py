"""User-code sinks: a per-task writer with a life cycle and a per-record callback.

Both run inside the executors.  A task's writer is opened once with the task
number, gets every record of its partition and is closed, also when a record
fails.  Task retries re-run a whole partition, so delivery is at least once;
sinks that must be exactly once write through Spark's committed file output
(see ``lifecycle_lines``) or key their output by batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame


def deliver_to_table(records: DataFrame, target: str) -> DataFrame:
    """Writes records to a table (the alert sink of the fraud jobs) and reads them back."""
    records.write.parquet(target)
    return records.sparkSession.read.schema(records.schema).parquet(target)


class LineWriter:
    """A per-task writer: ``open(task, epoch)``, ``write(record) -> text``, ``close()``.

    ``epoch`` is the number of the micro-batch, 0 for a table.  The default writes
    each record prefixed with ``"<task>> "``.
    """

    def open(self, task: int, epoch: int) -> None:
        self.task = task

    def write(self, record: str) -> str:
        return f"{self.task}> {record}"

    def close(self) -> None:
        self.task = None


def lifecycle_lines(records: DataFrame, text_col: str, make_writer: Callable[[], LineWriter], epoch: int = 0) -> DataFrame:
    """Runs one writer per task over ``text_col`` and returns what each wrote.

    Columns ``task, record, line``.  The caller writes the result with Spark's
    file output, whose commit protocol keeps a retried task from writing twice.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        writer = make_writer()
        writer.open(task, epoch)
        try:
            for pdf in batches:
                recs = pdf[text_col].tolist()
                yield pd.DataFrame(
                    {"task": [task] * len(recs), "record": recs, "line": [writer.write(r) for r in recs]}
                ).astype({"task": "int32"})
        finally:
            writer.close()

    return records.select(text_col).mapInPandas(run, "task int, record string, line string")


def deliver_each(records: DataFrame, callback: Callable[[dict], dict], target: str, mode: str = "errorifexists") -> DataFrame:
    """Calls ``callback`` with every record and returns its receipts, rows of the same columns.

    Spark writes the receipts to ``target`` and commits those of one attempt per
    task, so a repeated call leaves no second receipt.  Any storage that Spark can
    write to will do, and records stream through the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([callback(record) for record in batch.to_pylist()], batch.schema)

    records.mapInArrow(run, records.schema).write.mode(mode).parquet(target)
    return records.sparkSession.read.schema(records.schema).parquet(target)
