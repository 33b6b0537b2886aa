"""Fixed schemas of the keyed event tables and readers that apply them.

Schemas are declared, never inferred: each reader passes one of these to Spark
so that a file with a drifted schema fails loudly instead of changing types.
A table named ``name`` lives at ``{folder}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

KEY_TABLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("num", T.LongType()),
        T.StructField("ts", T.LongType()),
    ]
)

TIME_RANGE = T.StructType(
    [
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "behavior_topic": TOPIC,
    "visit_topic": TOPIC,
    "behavior_snapshot": KEY_TABLE,
    "visit_rows": T.StructType(
        [
            T.StructField("visit_id", T.LongType()),
            T.StructField("request_id", T.StringType()),
            T.StructField("visit_time_range", TIME_RANGE),
        ]
    ),
    "feed_lines": T.StructType(
        [T.StructField("line_seq", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "text_lines": T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "login_lines": T.StructType(
        [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
    ),
    "transactions": T.StructType(
        [
            T.StructField("txn_id", T.LongType()),
            T.StructField("account_id", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("amount", T.DoubleType()),
        ]
    ),
    "tuple_feed": T.StructType(
        [
            T.StructField("seq", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("word", T.StringType()),
            T.StructField("weight", T.IntegerType()),
        ]
    ),
}
SCHEMAS["tuple_feed_side"] = SCHEMAS["tuple_feed"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """Path pattern of a table's file or folder ``{name}.parquet`` and of its later parts ``{name}-*.parquet``."""
    return f"{folder.rstrip('/')}/{name}" + "{.parquet,-*.parquet}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    dedicated: bool = False,
) -> DataFrame:
    """Streaming read of one table's files in ``folder``.

    The folder may hold other tables.  A table is one file ``{name}.parquet``, a
    folder of that name with part files, or a growing set of parts named
    ``{name}-<anything>.parquet``.  A ``dedicated`` folder holds only this
    table, in any layout of Parquet files below it.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if dedicated:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder.rstrip("/") if dedicated else stream_path(folder, name))
