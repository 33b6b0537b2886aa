"""Jobs over keyed triples ``(seq, source, word, weight)`` in arrival order ``seq``.

Keys compare exactly: case and spaces matter, and multi-field keys compare
field by field.  Sums are 64-bit and skip NULL weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators import rolling, windows
from keyfold.operators.union import union_all_strict
from keyfold.sources.tables import read_table

FEED = "tuple_feed"
SIDE = "tuple_feed_side"


def tuples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Final 64-bit weight total and row count per (source, word)."""
    return tuples(spark, folder).groupBy("source", "word").agg(
        F.sum(F.col("weight").cast("bigint")).alias("weight_sum"), F.count(F.lit(1)).alias("cnt")
    )


def running_sums(df: DataFrame) -> DataFrame:
    """``seq, source, word, weight_sum``: running total of each (source, word) key."""
    return rolling.rolling_sum(df, ["source", "word"], ["seq"], "weight").select(
        "seq", "source", "word", "weight_sum"
    )


def rolling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """For every tuple, the running weight total of its (source, word) key."""
    return running_sums(tuples(spark, folder))


def rolling_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Left fold per word keeping the first record's source and adding weights."""
    out = rolling.rolling_fold_first_sum(tuples(spark, folder), ["word"], ["seq"], ["source"], "weight", "acc")
    return out.select("seq", "source", "word", F.col("acc").alias("weight"))


#: Adds a ``(source, word, weight)`` record to the result so far; a negative balance becomes 0.
#: A step ``(source, floor, added)`` turns a balance ``x`` into ``max(floor, x + added)``.
BALANCE_AT_LEAST_ZERO = rolling.Steps(
    of=lambda record: (record[0], 0, record[2] or 0),
    then=lambda a, b: (b[0], max(b[1], a[1] + b[2]), a[2] + b[2]),
    apply=lambda result, step: (step[0], result[1], max(step[1], (result[2] or 0) + step[2])),
)


def rolling_custom_reduce(spark: SparkSession, folder: str, reduce: Callable[[tuple, tuple], tuple] | rolling.Steps = BALANCE_AT_LEAST_ZERO) -> DataFrame:
    """Every step of folding each word's ``(source, word, weight)`` records with the caller's function."""
    records = tuples(spark, folder).select("seq", "source", "word", F.col("weight").cast("bigint").alias("weight"))
    return rolling.rolling_fold(records, "word", "seq", reduce)


def rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Running max weight per source; word from the source's first record."""
    out = rolling.rolling_extreme(tuples(spark, folder), ["source"], ["seq"], "weight", ["word"], largest=True)
    return out.select("seq", "source", "word", "weight")


def rolling_min(spark: SparkSession, folder: str) -> DataFrame:
    """Running min weight per source; word from the source's first record."""
    out = rolling.rolling_extreme(tuples(spark, folder), ["source"], ["seq"], "weight", ["word"], largest=False)
    return out.select("seq", "source", "word", "weight")


def _extreme_by(spark: SparkSession, folder: str, largest: bool, seq_name: str) -> DataFrame:
    out = rolling.rolling_extreme_by(tuples(spark, folder), ["source"], "seq", "weight", ["word", "weight"], largest)
    return out.select(
        "seq",
        "source",
        F.col("winner.seq").alias(seq_name),
        F.col("winner.word").alias("word"),
        F.col("winner.weight").alias("weight"),
    )


def rolling_max_by(spark: SparkSession, folder: str) -> DataFrame:
    """Whole record holding the source's running max weight; earliest wins ties."""
    return _extreme_by(spark, folder, True, "max_seq")


def rolling_min_by(spark: SparkSession, folder: str) -> DataFrame:
    """Whole record holding the source's running min weight; earliest wins ties."""
    return _extreme_by(spark, folder, False, "min_seq")


def key_by_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Running row count per key, with the stream keyed four ways.

    By position (field 2, the word), by name, by the fields (source, word) and
    by a computed value; position, name and selector give identical counts.
    """
    df = tuples(spark, folder)
    by_position = df.columns[2]
    ways = {
        "position": [F.col(by_position)],
        "name": [F.col("word")],
        "fields": [F.col("source"), F.col("word")],
        "selector": [F.concat(F.col("word"))],
    }
    parts = []
    for way, key_cols in ways.items():
        keyed = df.select("seq", *[c.alias(f"k{i}") for i, c in enumerate(key_cols)])
        counted = rolling.rolling_count(keyed, [f"k{i}" for i in range(len(key_cols))], ["seq"])
        parts.append(counted.select(F.lit(way).alias("way"), "seq", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_running_total(spark: SparkSession, folder: str, buckets: int = 2) -> DataFrame:
    """One running weight total shared by all words of a bucket, labelled with the word.

    Keys are assigned to ``buckets`` by a hash of the word, so the totals do not
    depend on task placement.  Each row gets the bucket's total so far.
    """
    df = tuples(spark, folder).withColumn("bucket", rolling.bucket_of(F.col("word"), buckets))
    out = rolling.rolling_sum(df, ["bucket"], ["seq"], "weight", out="total")
    return out.select("seq", "bucket", F.col("word").alias("key"), "total")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Both triple streams merged, duplicates kept; differing column types are an error."""
    return union_all_strict(read_table(spark, folder, FEED), read_table(spark, folder, SIDE))


def count_window(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Per word, the weight total of each full run of ``size`` consecutive tuples."""
    return windows.count_windows(tuples(spark, folder), ["word"], "seq", "weight", size).select(
        "word", "window_index", "first_seq", "last_seq", "weight_sum"
    )


def sliding_count_window(spark: SparkSession, folder: str, size: int = 5, slide: int = 3) -> DataFrame:
    """Per word, on every ``slide``-th tuple, the weight total of the last ``size`` tuples."""
    return windows.sliding_count_windows(tuples(spark, folder), ["word"], "seq", "weight", size, slide).select(
        "word", "n", "last_seq", "weight_sum"
    )


COUNT_WINDOW_APPLY_SCHEMA = "word string, window_index bigint, weight_sum bigint"


def window_total(key: tuple, window_index: int, rows: pd.DataFrame) -> list[tuple]:
    """User function over one count window: its word, index and 64-bit weight total."""
    weights = rows["weight"].to_numpy(dtype="float64", na_value=np.nan)
    present = weights[~np.isnan(weights)]
    total = int(present.astype(np.int64).sum()) if present.size else None
    return [(key[0], window_index, total)]


def count_window_apply(spark: SparkSession, folder: str, size: int = 3) -> DataFrame:
    """User function over each full run of ``size`` tuples of a word."""
    df = tuples(spark, folder).select("seq", "word", "weight")
    return windows.count_window_apply(df, ["word"], "seq", size, window_total, COUNT_WINDOW_APPLY_SCHEMA)


# Reference SQL (DuckDB) for the tuple-feed queries.
WEIGHT_TOTALS_SQL = """
SELECT source, word, sum(weight::BIGINT)::BIGINT AS weight_sum, count(*)::BIGINT AS cnt
FROM tuple_feed GROUP BY source, word
"""

RUNNING_WEIGHT_SUMS_SQL = """
SELECT seq, source, word,
       sum(weight::BIGINT) OVER (PARTITION BY source, word ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS weight_sum
FROM tuple_feed
"""

FIRST_SOURCE_FOLD_SQL = """
SELECT seq,
       first_value(source) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source,
       word,
       sum(weight::BIGINT) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS weight
FROM tuple_feed
"""

RUNNING_MAX_WEIGHT_SQL = """
SELECT seq, source,
       first_value(word) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS word,
       max(weight) OVER (PARTITION BY source ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS weight
FROM tuple_feed
"""

RUNNING_MIN_WEIGHT_SQL = RUNNING_MAX_WEIGHT_SQL.replace("max(weight)", "min(weight)")

RUNNING_ARGMAX_SQL = """
WITH w AS (
  SELECT seq, source,
         max_by(seq, (weight IS NOT NULL, weight, -seq)) OVER (PARTITION BY source ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_seq
  FROM tuple_feed
)
SELECT w.seq, w.source, w.max_seq, t.word, t.weight FROM w JOIN tuple_feed t ON t.seq = w.max_seq
"""

RUNNING_ARGMIN_SQL = """
WITH w AS (
  SELECT seq, source,
         min_by(seq, (weight IS NULL, weight, seq)) OVER (PARTITION BY source ORDER BY seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS min_seq
  FROM tuple_feed
)
SELECT w.seq, w.source, w.min_seq, t.word, t.weight FROM w JOIN tuple_feed t ON t.seq = w.min_seq
"""

KEYED_COUNTS_FOUR_WAYS_SQL = """
SELECT 'position' AS way, seq, count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM tuple_feed
UNION ALL
SELECT 'name', seq, count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM tuple_feed
UNION ALL
SELECT 'fields', seq, count(*) OVER (PARTITION BY source, word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM tuple_feed
UNION ALL
SELECT 'selector', seq, count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) FROM tuple_feed
"""

BOTH_FEEDS_SQL = """
SELECT seq, source, word, weight FROM tuple_feed
UNION ALL
SELECT seq, source, word, weight FROM tuple_feed_side
"""

_NUMBERED_SQL = """
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq) AS n FROM tuple_feed
)
"""

FULL_COUNT_WINDOWS_SQL = _NUMBERED_SQL + """
SELECT word, (n - 1) // 5 AS window_index, min(seq) AS first_seq, max(seq) AS last_seq,
       sum(weight::BIGINT)::BIGINT AS weight_sum
FROM t GROUP BY word, (n - 1) // 5 HAVING count(*) = 5
"""

SLIDING_COUNT_WINDOWS_SQL = _NUMBERED_SQL + """
SELECT f.word, f.n, f.seq AS last_seq, sum(r.weight::BIGINT)::BIGINT AS weight_sum
FROM t f JOIN t r ON r.word = f.word AND r.n BETWEEN f.n - 4 AND f.n
WHERE f.n % 3 = 0
GROUP BY f.word, f.n, f.seq
"""

COUNT_WINDOW_TOTALS_SQL = _NUMBERED_SQL + """
SELECT word, (n - 1) // 3 AS window_index, sum(weight::BIGINT)::BIGINT AS weight_sum
FROM t GROUP BY word, (n - 1) // 3 HAVING count(*) = 3
"""

STREAM_COUNT_WINDOWS_SQL = _NUMBERED_SQL + """
SELECT 'count_5' AS kind, word, max(seq) AS window_end_seq, sum(weight::BIGINT)::BIGINT AS weight_sum
FROM t GROUP BY word, (n - 1) // 5 HAVING count(*) = 5
UNION ALL
SELECT 'slide_5_3', f.word, f.seq, sum(r.weight::BIGINT)::BIGINT
FROM t f JOIN t r ON r.word = f.word AND r.n BETWEEN f.n - 4 AND f.n
WHERE f.n % 3 = 0
GROUP BY f.word, f.n, f.seq
"""

KEYED_PROCESS_SQL = """
SELECT seq, word AS key, count(*) OVER (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
FROM tuple_feed
"""

TUPLE_TEXT_SQL = """
SELECT '(' || source || ',' || word || ',' || coalesce(CAST(weight_sum AS VARCHAR), 'null') || ')' AS line
FROM (""" + RUNNING_WEIGHT_SUMS_SQL + """)
"""

TUPLE_CSV_SQL = """
SELECT source || ',' || word || ',' || coalesce(CAST(weight_sum AS VARCHAR), '') AS line
FROM (""" + RUNNING_WEIGHT_SUMS_SQL + """)
"""

TUPLE_MESSAGES_SQL = """
SELECT NULL::BLOB AS key, encode(line) AS value FROM (""" + TUPLE_TEXT_SQL + """)
"""

BALANCE_AT_LEAST_ZERO_SQL = """
WITH s AS (
  SELECT *, row_number() OVER w AS n, sum(coalesce(weight, 0)::BIGINT) OVER w AS total
  FROM tuple_feed WINDOW w AS (PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT seq, source, word,
       CASE WHEN n = 1 THEN weight
            ELSE total - least(0, min(CASE WHEN n > 1 THEN total END) OVER (
                PARTITION BY word ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) END::BIGINT AS weight
FROM s
"""
