"""Best-fit packing of documents into training sequences of a fixed length.

A sequence must not hold two documents of one source, nor two copies or near copies
of one text, so that a training step sees unlike documents.  Open sequences are held in
the order of their free space; each carries one bitmap of its sources and one of
its duplicate clusters.  A document goes to the fullest sequence with room for
it whose bitmaps do not clash: the search starts at the smallest sufficient
space and moves on to the next larger one until a sequence fits.

Documents are dealt by a hash to groups of a few thousand which are packed on
their own.  Only identifiers and lengths are shuffled, never texts, and a hot
source or a large group of copies is spread evenly over all groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows
from keyfold.llm.near_duplicates import near_duplicates
from keyfold.session import materialize

#: Documents packed together.
GROUP_ROWS = 4096


def best_fit(pieces: Iterable[tuple[int, int, int]], capacity: int) -> list[int]:
    """The sequence number of each ``(length, source bit, cluster bit)``, in the given order."""
    open_bins: list[tuple[int, int]] = []  # (free space, sequence), the fullest first
    sources, clusters, placed = [], [], []
    for length, source, cluster in pieces:
        k = bisect_left(open_bins, (length, -1))
        while k < len(open_bins) and (sources[open_bins[k][1]] & source or clusters[open_bins[k][1]] & cluster):
            k += 1
        if k < len(open_bins):
            free, at = open_bins.pop(k)
        else:
            free, at = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        sources[at] |= source
        clusters[at] |= cluster
        if free > length:
            insort(open_bins, (free - length, at))
        placed.append(at)
    return placed


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    id_col: str = "doc_id",
    length_col: str = "length",
    source_col: str = "source",
    cluster_col: str = "cluster",
) -> DataFrame:
    """``doc_id, start, length, pack_id, used``: where each piece of each document goes.

    A document longer than ``capacity`` is cut into full pieces and a rest;
    ``start`` is the piece's offset, and full pieces have a sequence to
    themselves.  ``used`` is the filled part of the sequence.  A null or zero
    length gives one empty piece.  Null sources and null clusters clash with
    nothing.  Repeated and null ids are packed as documents of their own.
    """
    rows = text_rows(docs, doc_id=id_col, length=length_col, source=source_col, cluster=cluster_col)
    groups = max(1, -(-docs.count() // GROUP_ROWS))
    length = F.greatest(F.coalesce(F.col("length").cast("long"), F.lit(0)), F.lit(0))
    starts = F.explode(F.expr(f"sequence(0L, greatest(whole - 1, 0L), {capacity}L)"))
    pieces = (
        rows.withColumn("whole", length)
        .select("row", "doc_id", "source", "cluster", "whole", starts.alias("start"))
        .withColumn("length", F.least(F.col("whole") - F.col("start"), F.lit(capacity)))
        .withColumn("part", F.pmod(F.xxhash64("row"), F.lit(groups)))
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "start"], ascending=[False, True, True], ignore_index=True)
        bits = [[1 << code if code >= 0 else 0 for code in pd.factorize(group[c])[0].tolist()] for c in ("source", "cluster")]
        at = pd.Series(best_fit(zip(group["length"].tolist(), *bits, strict=True), capacity))
        used = group["length"].groupby(at).transform("sum")
        return group[["doc_id", "start", "length"]].assign(pack_id=group["part"].astype(str) + "-" + at.astype(str), used=used)

    schema = f"doc_id {id_type}, start long, length long, pack_id string, used long"
    return pieces.select("part", "row", "doc_id", "source", "cluster", "start", "length").groupBy("part").applyInPandas(pack, schema)


def n_words() -> Column:
    return F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))


def with_lengths(docs: DataFrame) -> DataFrame:
    """Adds the length in words and a code of the text, equal for exact copies; for documents without near copies."""
    return docs.select("doc_id", "source", n_words().alias("length"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("cluster"))


def with_near_copies(docs: DataFrame) -> DataFrame:
    """Adds the length in words and the group of near copies; texts without a word are one group."""
    rows = text_rows(docs, doc_id="doc_id", text="text", source="source")
    group = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(-1)
    groups = near_duplicates(rows, id_col="row").select(F.col("doc_id").alias("row"), group.alias("cluster"))
    lengths = rows.select("row", "doc_id", "source", n_words().alias("length"))
    return materialize(lengths.join(groups, "row").drop("row"), "lengths")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs every document into sequences of 2048 words."""
    return pack_documents(with_near_copies(read_text_table(spark, folder, "documents")))
