"""Quality rules: statistics of each text, and lines that many documents of a host share.

A line is compared in small letters with its blanks reduced to single ones.
For every host the job counts in how many distinct documents a line occurs;
lines above the limit (menus, notices, licence lines) are removed, and a
document that loses most of its words with them is rejected.  Copies of one
document must not push its lines over the limit, so documents with the same words
in the same order count once.  All others count on their own, however much they
share: a page of menus with a few words of its own is a document like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import covered, read_text_table, text_rows, window_codes, word_codes
from keyfold.session import materialize

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
BLANKS = b" \t\n\r\x0b\x0c"


def line_codes(text: bytes) -> tuple[list[int], list[int]]:
    """The code of each normalised line that has a word, and its number of words."""
    lines = [line.split() for line in text.lower().split(b"\n")]
    lines = [words for words in lines if words]
    return [hash(b" ".join(words)) for words in lines], [len(words) for words in lines]


def describe(text: bytes) -> tuple:
    """The five counts, the codes and lengths of the lines, and the code of the whole text."""
    words = text.split()
    codes = word_codes(words)
    windows = window_codes(codes, 5)
    _, which, often = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = int(covered(often[which] > 1, 5, len(codes)).sum()) if len(often) < len(windows) else 0
    characters = len(text.decode()) if not text.isascii() else len(text)
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    line_keys, line_words = line_codes(text)
    return (
        len(words),
        characters - sum(text.count(bytes([b])) for b in BLANKS),
        sum(text.count(s.encode()) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated,
        line_keys,
        line_words,
        hash(b" ".join(words).lower()),
    )


def describe_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    longs = pa.list_(pa.int64())
    kinds = [pa.int64()] * 5 + [longs] * 2 + [pa.int64()]
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        found = [*zip(*(describe(t or b"") for t in texts), strict=True)] or [()] * len(kinds)
        columns = [pa.array(values, kind) for values, kind in zip(found, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *COUNTS, "lines", "line_words", "whole"])


def shared_lines(lines: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """``(host, line)`` of lines in over ``max_share`` of a host's distinct documents.

    ``lines`` has a row for each host, line and code of the whole text; a null line
    stands for the document itself, so the same count gives the host's total.
    """
    counts = lines.distinct().groupBy("host", "line").count()
    totals = counts.where("line IS NULL").select("host", F.col("count").alias("total"))
    often = counts.where(F.col("line").isNotNull() & (F.col("count") >= min_documents))
    return often.join(totals, often.host.eqNullSafe(totals.host)).where(F.col("count") > max_share * F.col("total")).select(often.host, "line")


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_share: float = 0.05,
    min_documents: int = 20,
    min_left: float = 0.25,
) -> DataFrame:
    """A row for each document: its counts, the base rules and the line rule.

    Returns ``doc_id``, the counts of ``COUNTS``, ``base_failed`` (under 10
    words, or over a fifth of them in repeated 5-word windows), ``n_removed``
    (words in lines that over ``max_share`` of the host's documents, and at
    least ``min_documents``, share), ``removed_lines`` (their codes) and
    ``kept``.  ``kept`` is false for a base failure or when less than
    ``min_left`` of the words remain.  A null text has no words; null hosts
    form one host; repeated and null ids keep a row each.
    """
    rows = text_rows(docs, doc_id=id_col, text=text_col, host=host_col)
    id_type, host_type = (rows.schema[c].dataType.simpleString() for c in ("doc_id", "host"))
    schema = f"id struct<row: long, doc_id: {id_type}, host: {host_type}>, {', '.join(f'{c} long' for c in COUNTS)}, lines array<long>, line_words array<long>, whole long"
    described = rows.select(F.struct("row", "doc_id", "host").alias("id"), "text").mapInArrow(describe_rows, schema)
    described = materialize(described.select("id.*", *COUNTS, "lines", "line_words", "whole"), "quality")

    marked = described.select("host", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines")).alias("line"), "whole")
    shared = shared_lines(marked, max_share, min_documents)
    lines = described.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    removed = (
        lines.join(shared, lines.host.eqNullSafe(shared.host) & (lines["l.lines"] == shared.line))
        .groupBy("row")
        .agg(F.sum("l.line_words").alias("n_removed"), F.collect_set("line").alias("removed_lines"))
    )
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_removed")
    return (
        described.join(removed, "row", "left")
        .withColumn("n_removed", F.coalesce("n_removed", F.lit(0)))
        .select("doc_id", *COUNTS, base_failed.alias("base_failed"), "n_removed", "removed_lines", (~base_failed & (left >= min_left * F.col("n_words"))).alias("kept"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Applies the rules to every document, with its source as the host."""
    return quality_rules(read_text_table(spark, folder, "documents"))
