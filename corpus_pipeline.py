"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of tables, and returns a DataFrame that is
written before the next step reads it; all but the last return the columns of
``documents``.  A decision holds for the rows with the same id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table
from keyfold.llm.decontamination import contaminated
from keyfold.llm.near_duplicates import near_duplicates
from keyfold.llm.packing import pack_documents, with_lengths
from keyfold.llm.quality_rules import quality_rules
from keyfold.llm.secret_scans import secret_spans
from keyfold.session import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Stands in the text for each secret.
MASK = "[secret]"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.select(*COLUMNS, F.struct("doc_id", F.xxhash64("text").alias("text")).alias("key"))


def with_text(docs: DataFrame) -> DataFrame:
    """The columns of documents, with the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops rejected documents, and from the others the lines that too many documents share."""
    docs = keyed(docs)
    rules = quality_rules(docs, id_col="key").where("NOT kept OR n_removed > 0")
    changes = rules.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.first("removed_lines").alias("removed_lines")).withColumnRenamed("doc_id", "key")
    kept = docs.join(changes, "key", "left").where("kept IS NULL OR kept").select(*COLUMNS, "removed_lines")

    def cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for k, codes in enumerate(batch.column("removed_lines").to_pylist()):
                if codes:
                    gone = set(codes)
                    texts[k] = "\n".join(line for line in texts[k].split("\n") if hash(b" ".join(line.encode().lower().split())) not in gone)
            others = {c: batch.column(c) for c in COLUMNS}
            yield pa.RecordBatch.from_pydict(others | {"text": pa.array(texts, pa.string())})

    return with_text(kept.mapInArrow(cut_lines, kept.select(*COLUMNS).schema))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles: the smallest id.

    Rows are numbered, so that a repeated id takes no other text with it.  Rows without an id are kept.
    """
    rows = docs.select(F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id()).alias("row"), *COLUMNS)
    groups = near_duplicates(rows, id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first"))
    return rows.join(first.select("first.row", F.lit(True).alias("first")), "row", "left").where("row IS NULL OR first").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    docs = keyed(docs)
    found = contaminated(docs, read_text_table(spark, folder, "benchmark"), id_col="key").select(F.col("doc_id").alias("key")).distinct()
    return docs.join(found, "key", "left_anti").select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces every live secret in the texts and keeps all documents.

    Who holds a value is counted over all raw documents, as copies that earlier
    steps dropped tell a published example from a live credential.
    """
    docs = keyed(docs)
    rows, spans = secret_spans(docs, id_col="key", corpus=read_text_table(spark, folder, "documents"))
    found = spans.where("live").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    found = rows.join(found, "row").groupBy(F.col("doc_id").alias("key")).agg(F.first("spans").alias("spans"))

    def mask(state, span):
        before = F.substring(F.col("text"), state["at"] + 1, span["start"].cast("int") - state["at"])
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(before, F.lit(MASK)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["stop"].cast("int")).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(F.col("text"), state["at"] + 1, F.length("text")))
    masked = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.aggregate("spans", start, mask, rest))
    return with_text(docs.join(found, "key", "left").withColumn("text", masked))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into sequences of 2048 words."""
    return pack_documents(with_lengths(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_text_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
