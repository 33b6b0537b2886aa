"""Rolling aggregates: one output per input record, in arrival order per key.

These are the keyed stream aggregates of a stream processor expressed on a
DataFrame with an explicit arrival-order column.  Each returns the input rows
with the aggregate's value after that row; all are built on the skew-safe
scans of :mod:`keyfold.operators.scan`.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.scan import BUCKET, DEFAULT_BUCKET_ROWS, add_buckets, running


def rolling_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                out: str = "weight_sum", bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """64-bit running sum of non-null ``value`` per key; NULL while all are NULL."""
    return running(df, keys, order, {out: ("sum", F.col(value).cast("bigint"))}, bucket_rows=bucket_rows)


def rolling_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "n",
                  bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Number of the key's rows at or before each row (its 1-based position)."""
    return running(df, keys, order, {out: ("count", None)}, bucket_rows=bucket_rows)


def rolling_extreme(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                    keep_first: Sequence[str], largest: bool = True,
                    bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Running max (or min) of ``value``; ``keep_first`` columns come from the key's first row."""
    aggs: dict = {value: ("max" if largest else "min", F.col(value))}
    for c in keep_first:
        aggs[c] = ("first", F.col(c))
    return running(df, keys, order, aggs, bucket_rows=bucket_rows)


def rolling_extreme_by(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                       payload: Sequence[str], largest: bool = True,
                       bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """The whole record holding the key's running max (or min) of ``value``.

    NULL values never win; among equal values the earliest ``seq`` wins; before
    any non-null value the key's first record is the winner.  Adds a struct
    column ``winner`` with ``seq`` and the ``payload`` columns.
    """
    v = F.col(value)
    rest = [F.col(seq).alias("seq"), *[F.col(c).alias(c) for c in payload]]
    if largest:
        cand = F.struct(v.isNotNull().alias("_has"), v.alias("_v"), (-F.col(seq)).alias("_o"), *rest)
        kind = "max"
    else:
        cand = F.struct(v.isNull().alias("_has"), v.alias("_v"), F.col(seq).alias("_o"), *rest)
        kind = "min"
    return running(df, keys, [seq], {"winner": (kind, cand)}, bucket_rows=bucket_rows)


def rolling_fold_first_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                           first_cols: Sequence[str], value: str, out: str,
                           bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Left fold that keeps the first record's ``first_cols`` and adds up ``value``."""
    aggs: dict = {out: ("sum", F.col(value).cast("bigint"))}
    for c in first_cols:
        aggs[f"_first_{c}"] = ("first", F.col(c))
    res = running(df, keys, order, aggs, bucket_rows=bucket_rows)
    for c in first_cols:
        res = res.withColumn(c, F.col(f"_first_{c}")).drop(f"_first_{c}")
    return res


@dataclass(frozen=True)
class Steps:
    """A reduce function in parts that combine, so that one key's fold can be split over tasks.

    ``of(record)`` is the step that a record makes, ``then(a, b)`` the one step
    that does what ``a`` and then ``b`` do, and ``apply(result, step)`` the next
    result.  Steps are plain values such as tuples.
    """

    of: Callable[[tuple], Any]
    then: Callable[[Any, Any], Any]
    apply: Callable[[tuple, Any], tuple]

    def __call__(self, result: tuple, record: tuple) -> tuple:
        return self.apply(result, self.of(record))


#: The result with which a range of a key's records begins, on a row in front of them.
CARRIED = "_kf_carried"


def rolling_fold(df: DataFrame, key: str, order: str, reduce: Callable[[tuple, tuple], tuple] | Steps,
                 bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Folds each key's records in ``order`` with ``reduce(result so far, record)``, one row per step.

    Records and results are tuples of the columns other than ``order``, in the
    order of ``df``.  A key's first record is its first result.  With ``Steps``
    a key's records are cut into ranges that are folded apart.  Any other
    function has to see a key's records one after the other, so a key stays in
    one task; the records stream through it and only one result is held.
    """
    names = df.columns
    fields = [n for n in names if n != order]
    place = fields.index(key)
    ranged = add_buckets(df, [order], bucket_rows) if isinstance(reduce, Steps) else None
    if ranged is None:
        ranged = df.withColumn(BUCKET, F.lit(0).cast("long"))
        carried = None
    else:
        carried = _results_before(ranged, key, order, fields, reduce)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = group = None
        for batch in batches:
            results, taken = [], []
            records = zip(*(batch.column(f).to_pylist() for f in fields), strict=True)
            for k, (before, record) in enumerate(zip(batch.column(CARRIED).to_pylist(), records, strict=True)):
                if before is not None:
                    result, group = pickle.loads(before), record[place]
                    continue
                result = record if result is None or group != record[place] else reduce(result, record)
                group = record[place]
                results.append(result)
                taken.append(k)
            columns = dict(zip(fields, zip(*results, strict=True), strict=True)) if results else dict.fromkeys(fields, ())
            orders = batch.column(order).take(pa.array(taken, pa.int64()))
            yield pa.RecordBatch.from_arrays([orders if n == order else pa.array(columns[n], batch.schema.field(n).type) for n in names], names)

    rows = ranged.withColumn(CARRIED, F.lit(None).cast("binary"))
    if carried is not None:
        rows = rows.unionByName(carried, allowMissingColumns=True)
    dealt = rows.repartition(key, BUCKET).sortWithinPartitions(key, BUCKET, F.col(CARRIED).isNull(), order)
    return dealt.mapInArrow(run, T.StructType([T.StructField(f.name, f.dataType) for f in df.schema]))


def _results_before(ranged: DataFrame, key: str, order: str, fields: Sequence[str], steps: Steps) -> DataFrame:
    """For each range of a key, the result of all earlier ones; null in the key's first range.

    A range is first summed up as its first record and one step for all others.
    """
    place = list(fields).index(key)

    def emitted(rows: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
        kinds = [batch.schema.field(key).type, pa.int64(), pa.binary()]
        columns = zip(*rows, strict=True) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], [key, BUCKET, CARRIED])

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = first = rest = batch = None
        for batch in batches:
            done = []
            records = zip(*(batch.column(f).to_pylist() for f in fields), strict=True)
            for bucket, record in zip(batch.column(BUCKET).to_pylist(), records, strict=True):
                if group != (record[place], bucket):
                    if group is not None:
                        done.append((*group, pickle.dumps((first, rest))))
                    group, first, rest = (record[place], bucket), record, None
                else:
                    step = steps.of(record)
                    rest = step if rest is None else steps.then(rest, step)
            yield emitted(done, batch)
        if group is not None:
            yield emitted([(*group, pickle.dumps((first, rest)))], batch)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = group = None
        for batch in batches:
            done = []
            for own, bucket, summary in zip(*(batch.column(c).to_pylist() for c in (key, BUCKET, CARRIED)), strict=True):
                if own != group:
                    result = None
                done.append((own, bucket, pickle.dumps(result)))
                first, rest = pickle.loads(summary)
                result = first if result is None else steps(result, first)
                result = result if rest is None else steps.apply(result, rest)
                group = own
            yield emitted(done, batch)

    schema = T.StructType([T.StructField(key, ranged.schema[key].dataType), T.StructField(BUCKET, T.LongType()), T.StructField(CARRIED, T.BinaryType())])
    summaries = ranged.repartition(key, BUCKET).sortWithinPartitions(key, BUCKET, order).mapInArrow(sum_up, schema)
    return summaries.repartition(key).sortWithinPartitions(key, BUCKET).mapInArrow(carry, schema)


def bucket_of(key: Column, buckets: int) -> Column:
    """Stable bucket number of a key, independent of task placement."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
