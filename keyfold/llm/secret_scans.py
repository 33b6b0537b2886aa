"""Secret scans: credential patterns, and who in the corpus holds each value.

Fixed patterns find assignments, access keys and long hexadecimal strings.
Longer mixed strings are only candidates: the job counts for every value, by its
hash, the repositories and owners that hold it.  A value copied into many
repositories or by many owners is a published example; one that few hold looks like
a live credential and is reported.  Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows
from keyfold.session import materialize

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kind: pattern, the group that holds the value, and the value's least length.  The least
#: length stands in the pattern itself where this cannot move the start of a later match.
PATTERNS = {
    "assign": (ASSIGNMENT, 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "candidate": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20),
}
BASE_KINDS = ["assign", "access", "hex"]


def matches(kind: str) -> Column:
    """The matches of a kind with their values and the length of the text before each one."""
    pattern, group, _ = PATTERNS[kind]
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split("text", pattern, -1), F.length)
    zipped = F.arrays_zip(gaps.alias("gap"), F.transform(found, F.length).alias("size"), values.alias("value"))
    rows = F.transform(zipped, lambda x: F.struct(F.lit(kind).alias("kind"), x["gap"].alias("gap"), x["size"].alias("size"), x["value"].alias("value")))
    # The last gap has no match after it.
    return F.when(F.col("text").rlike(pattern), F.filter(rows, lambda x: x["value"].isNotNull()))


def span_text(chosen: Column) -> Column:
    """``kind:start:end`` of the chosen spans of a group by start, then kind, joined by commas."""
    spans = F.array_sort(F.collect_list(F.when(chosen, F.struct("start", "rank", "kind", "stop"))))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def found_values(rows: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The rows without their texts, and every match that is long enough, with the hash of its value."""
    found = F.flatten(F.filter(F.array(*(matches(kind) for kind in PATTERNS)), lambda x: x.isNotNull()))
    scanned = materialize(rows.select("row", "doc_id", "repository", "owner", found.alias("found")), name)
    one_kind = Window.partitionBy("row", "kind").orderBy("at")
    spans = scanned.select("row", "repository", "owner", F.posexplode("found").alias("at", "m")).select("row", "repository", "owner", "at", "m.*")
    spans = spans.withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(one_kind)).withColumn("start", F.col("stop") - F.col("size"))
    least = F.coalesce(*(F.when(F.col("kind") == kind, F.lit(n)) for kind, (_, _, n) in PATTERNS.items()))
    return scanned.select("row", "doc_id"), spans.where(F.length("value") >= least).withColumn("value_hash", F.sha2("value", 256))


def secret_spans(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    max_owners: int = 2,
    max_repositories: int = 20,
    corpus: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The scanned rows ``(row, doc_id)`` and the spans found in them.

    A span has ``row, kind, start, stop`` (code points, end exclusive),
    ``value_hash``, the numbers of ``repositories`` and ``owners`` that hold the
    value, and ``live`` (at most ``max_owners`` owners and ``max_repositories``
    repositories).  Matches of the fixed patterns always stay; a candidate stays as
    kind ``live`` if it is live and overlaps none of them.  Null texts have no spans;
    null owners count as none.  ``corpus`` has the same columns and names who holds
    each value where ``docs`` is only a part of it, such as one without copies.
    """
    columns = {"doc_id": id_col, "text": text_col, "repository": repository_col, "owner": owner_col}
    rows, spans = found_values(text_rows(docs, **columns), "secrets")
    holders = spans if corpus is None else found_values(text_rows(corpus, **columns | {"doc_id": repository_col}), "held_secrets")[1]

    held = holders.select("value_hash", "repository", "owner").distinct()
    held = held.groupBy("value_hash").agg(F.countDistinct("repository").alias("repositories"), F.countDistinct("owner").alias("owners"))
    few = (F.col("owners") <= max_owners) & (F.col("repositories") <= max_repositories)
    # A value that changed since the corpus was read has no holder there.
    spans = spans.join(held, "value_hash", "left").fillna(0, ["repositories", "owners"]).withColumn("live", few)

    fixed = F.col("kind").isin(BASE_KINDS)
    by_start = Window.partitionBy("row").orderBy("start", "stop")
    before = F.max(F.when(fixed, F.col("stop"))).over(by_start)
    after = F.min(F.when(fixed, F.col("start"))).over(Window.partitionBy("row").orderBy(F.desc("start"), F.desc("stop")))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("stop")) >= F.col("stop"))
    spans = spans.withColumn("clear", clear).where(fixed | (F.col("live") & F.col("clear")))
    kind = F.when(fixed, F.col("kind")).otherwise("live")
    return rows, spans.select("row", kind.alias("kind"), "start", "stop", "value_hash", "repositories", "owners", "live")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets of every document; each document is a repository of its source."""
    rows, spans = secret_spans(read_text_table(spark, folder, "documents"))
    kinds = [*BASE_KINDS, "live"]
    fixed = F.col("kind").isin(BASE_KINDS)
    per_row = (
        spans.withColumn("rank", F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")))
        .groupBy("row")
        .agg(
            *(F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE_KINDS),
            span_text(fixed).alias("base"),
            span_text(F.lit(True)).alias("spans"),
            F.count(F.when(F.col("live"), 1)).alias("n_live"),
            F.count(F.when(~F.col("live"), 1)).alias("n_copied"),
        )
    )
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    found = rows.join(per_row, "row", "left").fillna(0, [*counts, "n_live", "n_copied"]).fillna("", ["base", "spans"])
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans", "n_live", "n_copied")
