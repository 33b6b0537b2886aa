"""Writers, callbacks and table functions that users supply, on tables and streams.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from keyfold.plans import sinks
from keyfold.session import fresh_dir
from keyfold.sinks.callbacks import deliver_each
from keyfold.sources.tables import SCHEMAS, read_table


def write_stream(spark, rows, folder, name, order, parts):
    """Files of a table, cut along ``order`` and dated so that a stream reads them in turn."""
    rows = sorted(rows, key=order)
    for k in range(parts):
        part = spark.createDataFrame(rows[len(rows) * k // parts : len(rows) * (k + 1) // parts], SCHEMAS[name])
        pq.write_table(part.toArrow(), folder / f"{name}-{k}.parquet")
        os.utime(folder / f"{name}-{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))


def test_a_repeated_batch_replaces_what_its_writers_wrote(spark, tmp_path):
    sums = spark.createDataFrame([(1, "s", "a", 3), (2, None, "b", None)], sinks.SUMS_SCHEMA)
    for _ in range(2):
        sinks.to_lifecycle_sink(sums, f"{tmp_path}/batch=4", "overwrite", epoch=4)
    assert sorted(r.record for r in spark.read.parquet(f"{tmp_path}/batch=4").collect()) == ["(null,b,null)", "(s,a,3)"]


def test_callbacks_get_every_record_and_return_receipts(spark):
    records = spark.createDataFrame([(k, None if k % 5 == 0 else f"w{k}") for k in range(40)], "seq bigint, word string").repartition(3)
    taken = deliver_each(records, lambda record: {"seq": -record["seq"], "word": record["word"]}, fresh_dir(spark, "receipts"))
    assert sorted(r.seq for r in taken.collect()) == list(range(-39, 1))
    assert deliver_each(records.limit(0), dict, fresh_dir(spark, "receipts")).count() == 0
