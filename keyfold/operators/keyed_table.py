"""Aggregating primary-key table: merge, sequence field and change log.

The table holds one row per primary key.  Merging a batch of events applies a
function per column: ``num`` adds up the batch's event count and ``ts``, the
sequence field, keeps its greatest value, so an older event is counted but never
lowers ``ts``.  Both functions are commutative and associative, so the merged
table does not depend on how events are cut into commits or in which order they
arrive; every operator here is therefore a grouped aggregate (map-side combined,
so a hot key costs one partial row per task) plus joins on the key.

Change rows follow the usual change-log kinds: ``+I`` for a key seen for the
first time, ``-U`` (the row before) and ``+U`` (the row after) for an update.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.tables import KEY_TABLE

PRIMARY_KEY = ("id", "behavior")


def empty_table(spark) -> DataFrame:
    return spark.createDataFrame([], KEY_TABLE)


def reject_bad_keys(rows: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Fails the job on a row whose key or sequence field is NULL."""
    bad = F.lit(False)
    for k in (*keys, "ts"):
        bad = bad | F.col(k).isNull()
    return rows.withColumn(
        "ts", F.when(~bad, F.col("ts")).otherwise(F.raise_error(F.lit("NULL key or ts in key table input")))
    )


def batch_delta(events: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Per-key contribution of a batch of events: ``num`` events, greatest ``ts``."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num"), F.max("ts").alias("ts")
    )


def merge_rows(current: DataFrame, delta: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Table after merging per-key deltas (or raw table rows) into ``current``."""
    return merged(current.select(*keys, "num", "ts").unionByName(delta.select(*keys, "num", "ts")), keys)


def merged(rows: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """One row per key from any number of rows for it."""
    return rows.groupBy(*keys).agg(F.sum("num").alias("num"), F.max("ts").alias("ts"))


def upsert_events(current: DataFrame, events: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Merge raw events ``(keys..., ts)`` into the table ``current``."""
    return merge_rows(current, batch_delta(reject_bad_keys(events, keys), keys), keys)


def _images(old_num: Column, old_ts: Column, new_num: Column, new_ts: Column, existed: Column) -> Column:
    old_img = F.struct(F.lit("-U").alias("op"), old_num.alias("num"), old_ts.alias("ts"))
    new_upd = F.struct(F.lit("+U").alias("op"), new_num.alias("num"), new_ts.alias("ts"))
    new_ins = F.struct(F.lit("+I").alias("op"), new_num.alias("num"), new_ts.alias("ts"))
    return F.when(existed, F.array(old_img, new_upd)).otherwise(F.array(new_ins))


def commit_with_changes(
    current: DataFrame, delta: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """One commit of per-key deltas: every row of the new table plus its changes.

    Returns the new table's rows with an extra ``changes`` array (empty for keys
    the commit did not touch), so one join yields both the table and its change
    log.
    """
    old = current.select(*keys, F.col("num").alias("o_num"), F.col("ts").alias("o_ts"))
    d = delta.select(*keys, F.col("num").alias("d_num"), F.col("ts").alias("d_ts"))
    joined = old.join(d, list(keys), "full_outer")
    new_num = F.coalesce(F.col("o_num"), F.lit(0)) + F.coalesce(F.col("d_num"), F.lit(0))
    new_ts = F.greatest(F.col("o_ts"), F.col("d_ts"))
    changes = F.when(
        F.col("d_num").isNotNull(),
        _images(F.col("o_num"), F.col("o_ts"), new_num, new_ts, F.col("o_num").isNotNull()),
    ).otherwise(F.array().cast("array<struct<op:string,num:bigint,ts:bigint>>"))
    return joined.select(*keys, new_num.alias("num"), new_ts.alias("ts"), changes.alias("changes"))


def changes_of(committed: DataFrame, keys: Sequence[str] = PRIMARY_KEY) -> DataFrame:
    """Change rows ``op, keys..., num, ts`` of a ``commit_with_changes`` result."""
    return committed.select(*keys, F.inline("changes")).select("op", *keys, "num", "ts")


def single_commit_changelog(
    snapshot: DataFrame, events: DataFrame, keys: Sequence[str] = PRIMARY_KEY
) -> DataFrame:
    """Changes of committing all ``events`` at once onto ``snapshot``."""
    delta = batch_delta(reject_bad_keys(events, keys), keys)
    old = snapshot.select(*keys, F.col("num").alias("o_num"), F.col("ts").alias("o_ts"))
    touched = delta.join(old, list(keys), "left")
    new_num = F.coalesce(F.col("o_num"), F.lit(0)) + F.col("num")
    new_ts = F.greatest(F.col("o_ts"), F.col("ts"))
    imgs = _images(F.col("o_num"), F.col("o_ts"), new_num, new_ts, F.col("o_num").isNotNull())
    return touched.select(*keys, F.inline(imgs)).select("op", *keys, "num", "ts")


def per_commit_changelog(
    snapshot: DataFrame,
    events: DataFrame,
    commit: Column,
    keys: Sequence[str] = PRIMARY_KEY,
) -> DataFrame:
    """Change log of committing ``events`` in commits ordered by ``commit``.

    All commits are computed in one distributed pass rather than a loop: the
    per-(key, commit) deltas are aggregated once, then a running sum and max
    over each key's commits (at most one row per commit per key) gives every
    key's row before and after each commit it touched.
    """
    per = (
        reject_bad_keys(events, keys)
        .withColumn("commit", commit)
        .groupBy(*keys, "commit")
        .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("mts"))
    )
    w = Window.partitionBy(*keys).orderBy("commit")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    per = (
        per.withColumn("cum_n", F.sum("n").over(upto))
        .withColumn("cum_ts", F.max("mts").over(upto))
        .withColumn("prev_ts", F.max("mts").over(before))
    )
    snap = snapshot.select(*keys, F.col("num").alias("s_num"), F.col("ts").alias("s_ts"))
    j = per.join(snap, list(keys), "left")
    base = F.coalesce(F.col("s_num"), F.lit(0))
    new_num = base + F.col("cum_n")
    new_ts = F.greatest(F.col("s_ts"), F.col("cum_ts"))
    old_num = base + F.col("cum_n") - F.col("n")
    old_ts = F.greatest(F.col("s_ts"), F.col("prev_ts"))
    existed = F.col("s_num").isNotNull() | (F.col("cum_n") > F.col("n"))
    imgs = _images(old_num, old_ts, new_num, new_ts, existed)
    return j.select("commit", *keys, F.inline(imgs)).select("commit", "op", *keys, "num", "ts")


def hour_of(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, as a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
