"""Helpers shared by the text operators: tables, word windows, connected groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.session import materialize
from keyfold.sources.tables import table_path

#: Multipliers of the window hash (odd 64-bit numbers).
ROLL, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_rows(docs: DataFrame, **columns: str) -> DataFrame:
    """The named columns under fixed names, with a ``row`` number of its own for each row.

    ``row`` keeps repeated and null ids apart.  It depends on the file split and
    the position in it, so a recomputed task gives the same numbers.
    """
    picked = [F.col(f"`{column}`").alias(name) for name, column in columns.items()]
    return docs.select(F.monotonically_increasing_id().alias("row"), *picked)


def word_codes(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit code per word.  Spark fixes PYTHONHASHSEED, so all workers agree."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(32))) * MIX
    codes = (codes ^ (codes >> np.uint64(29))) * ROLL
    return codes ^ (codes >> np.uint64(32))


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """The code of each window of ``width`` consecutive words, by its first word."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * ROLL + codes[k : k + n]
    return mixed(out)


def covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins where ``starts`` is true."""
    ends = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(starts)
    ends[at] += 1
    np.subtract.at(ends, at + width, 1)
    return np.cumsum(ends[:-1]) > 0


def connected_groups(edges: DataFrame, name: str) -> DataFrame:
    """``(node, root)`` for every node of the edges ``(a, b)``; root is the group's smallest node.

    Alternates two steps until nothing changes: link the larger neighbours of a
    node to its smallest one, then the smaller ones.  Each round is one pass of
    aggregates and joins over the edges and is written to the shared folder.
    """

    def ordered(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a <> b")
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    state, pairs = None, materialize(ordered(edges), name)
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        pairs = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m"))
        links = F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        pairs = materialize(ordered(pairs.join(least, "a").select(links.alias("l")).select("l.*")), name)
        seen = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            break
        state = seen
    roots = pairs.select("b", "b").distinct()
    return pairs.union(roots).toDF("node", "root")
