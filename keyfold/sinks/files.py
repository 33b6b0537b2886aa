"""File sinks: text lines and header-less CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text_lines(df: DataFrame, line: Column, target: str, mode: str = "errorifexists") -> None:
    """One text line per row into ``target``, which may end up holding several files.

    ``mode="overwrite"`` replaces the folder's contents; pass it only for a
    folder the calling job created itself.
    """
    df.select(line.alias("value")).write.mode(mode).option("lineSep", "\n").text(target)


def csv_line(df: DataFrame, delimiter: str = ",") -> Column:
    """One delimited line of all columns: no header, no quoting, no trimming, NULL as empty.

    Spark's CSV writer cannot switch quoting off (a field holding the delimiter
    is always wrapped), so the line is built with ``concat_ws``.
    """
    return F.concat_ws(delimiter, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])


def write_csv(df: DataFrame, target: str, mode: str = "errorifexists") -> None:
    """Header-less comma-separated lines, one per row, into ``target``."""
    write_text_lines(df, csv_line(df), target, mode)


def read_lines(spark, target: str) -> DataFrame:
    """Every line of every file in a folder, as ``line``."""
    return spark.read.option("lineSep", "\n").text(target).withColumnRenamed("value", "line")
