"""Ranked search of whole texts for a set of queries, with joint bounds of term pairs.

1. One pass over all texts keeps, for each text, its length in terms and how often it
   holds each term that some query asks for.  The terms' document counts and the mean
   length follow from these rows.
2. The rows are cut into shards.  A shard lists for each term its documents with the
   term's share of their score, and the greatest such share.  For each pair of terms
   that a query bounds together, the documents that hold both are intersected once, and
   the greatest sum of both shares is stored: two common words seldom reach their
   greatest shares in the same document.
3. A query adds up its terms from the most to the least promising pair.  Once the
   bounds of the remaining pairs together can't lift a new document over the score
   that is 50th so far, only documents that can still pass it are looked up in the
   remaining lists.
4. The best documents of all shards are ranked.

Scores are whole numbers, so the result does not depend on the order of additions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows
from keyfold.session import materialize

#: Queries answered in one pass; more are answered in further passes.
QUERIES_AT_ONCE = 5000
#: Documents of a shard.
SHARD_ROWS = 20_000
#: Makes A-Z small and every other ASCII character that is no letter or digit a blank.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
SHARD = (
    "ids array<long>, terms array<int>, starts array<int>, places binary, shares binary, tops array<long>, "
    "pairs array<struct<a: int, b: int, top: long>>"
)


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def term_weight(n_docs: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def term_rows(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n, terms, counts``: a text's number of terms, and its counts of those in the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = terms_of(text)
                held = Counter(filter(None, map(number.get, words)))
                sizes.append(len(words))
                terms.append([*held])
                counts.append([*held.values()])
            columns = [pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def paired(terms: list[int], weights: dict[int, int]) -> list[tuple[int, ...]]:
    """A query's terms by falling weight, two and two; the heaviest stands alone if their number is odd."""
    order = sorted(terms, key=lambda t: (-weights[t], t))
    odd = len(order) % 2
    return [tuple(order[:odd])] * odd + [tuple(sorted(order[k : k + 2])) for k in range(odd, len(order), 2)]


def index_shards(rows: DataFrame, weights: dict[int, int], pairs: set[tuple[int, int]], n_docs: int, n_terms: int) -> DataFrame:
    """One row per shard: its documents, each term's list of places and score shares, and the bounds."""
    held = rows.sparkSession.sparkContext.broadcast((weights, sorted(pairs)))

    def shard(ids: list, sizes: list, terms: np.ndarray, places: np.ndarray, counts: np.ndarray) -> dict:
        weights, pairs = held.value
        length = 50 + 50 * np.array(sizes, np.int64) * n_docs // n_terms
        order = np.lexsort([places, terms])
        terms, places, counts = terms[order], places[order], counts[order]
        weight = np.array([weights[t] for t in terms.tolist()], np.int64)
        shares = weight * (1_000_000_000 * counts // (1000 * counts + 20 * length[places]))
        names, starts = np.unique(terms, return_index=True)
        tops = np.maximum.reduceat(shares, starts) if len(names) else np.empty(0, np.int64)
        cuts = [*starts.tolist(), len(terms)] if len(names) else [0]
        lists = {t: (places[a:b], shares[a:b]) for t, a, b in zip(names.tolist(), cuts, cuts[1:], strict=False)}
        joint = []
        for a, b in pairs:
            if a in lists and b in lists:
                both, at_a, at_b = np.intersect1d(lists[a][0], lists[b][0], assume_unique=True, return_indices=True)
                if len(both):
                    joint.append({"a": a, "b": b, "top": int((lists[a][1][at_a] + lists[b][1][at_b]).max())})
        return {
            "ids": ids, "terms": names.tolist(), "starts": cuts, "places": places.astype("<i4").tobytes(),
            "shares": shares.astype("<i8").tobytes(), "tops": tops.tolist(), "pairs": joint,
        }

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def row() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting).sort_by("doc_id").combine_chunks()
            per_row = table.column("terms").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            flat = [table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts")]
            places = np.repeat(np.arange(len(table)), per_row)
            built = shard(table.column("doc_id").to_pylist(), table.column("n").to_pylist(), flat[0], places, flat[1])
            return pa.RecordBatch.from_pylist([built], pa_schema)

        for batch in batches:
            for low in range(0, batch.num_rows, SHARD_ROWS):
                waiting.append(batch.slice(low, SHARD_ROWS))
                if sum(b.num_rows for b in waiting) >= SHARD_ROWS:
                    yield row()
                    waiting.clear()
        if waiting:
            yield row()

    pair = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("top", pa.int64())])
    pa_schema = pa.schema([
        ("ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())), ("places", pa.binary()),
        ("shares", pa.binary()), ("tops", pa.list_(pa.int64())), ("pairs", pa.list_(pair)),
    ])
    return rows.mapInArrow(build, SHARD)


def best_places(groups: list[tuple[int, ...]], lists: dict, tops: dict, joint: dict, n_places: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and scores of at least the ``k`` best documents of a shard for one query."""
    groups = [held for g in groups if (held := tuple(t for t in g if t in lists))]
    bounds = [max([tops[t] for t in g] + [joint.get(g, 0)]) for g in groups]
    order = sorted(range(len(groups)), key=lambda g: -bounds[g])
    rest = sum(bounds)
    scores = np.zeros(n_places, np.int64)
    chosen = None
    for g in order:
        enough = np.partition(scores, -k)[-k] if n_places > k else 0
        if chosen is None and rest < enough:
            chosen = np.arange(n_places)
        if chosen is not None:
            chosen = chosen[scores[chosen] + rest >= enough]
        for t in groups[g]:
            places, shares = lists[t]
            if chosen is None:
                scores[places] += shares
            else:
                at = np.minimum(np.searchsorted(places, chosen), len(places) - 1)
                hit = places[at] == chosen
                scores[chosen[hit]] += shares[at[hit]]
        rest -= bounds[g]
    chosen = np.flatnonzero(scores) if chosen is None else chosen[scores[chosen] > 0]
    best = np.lexsort([chosen, -scores[chosen]])[:k]
    return chosen[best], scores[chosen[best]]


def search_shards(shards: DataFrame, queries: list[tuple[int, list[tuple[int, ...]]]], k: int) -> DataFrame:
    """``query, doc_id, score``: the ``k`` best documents of each shard for each query."""
    asked = shards.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names if c != "ids"}
                ids = batch.column("ids")[at].values
                places, shares = np.frombuffer(row["places"], "<i4"), np.frombuffer(row["shares"], "<i8")
                cuts = zip(row["terms"], row["starts"], row["starts"][1:], strict=False)
                lists = {t: (places[a:b], shares[a:b]) for t, a, b in cuts}
                tops = dict(zip(row["terms"], row["tops"], strict=True))
                joint = {(p["a"], p["b"]): p["top"] for p in row["pairs"]}
                for query, groups in asked.value:
                    best, scores = best_places(groups, lists, tops, joint, len(ids), k)
                    if len(best):
                        columns = [pa.array(np.full(len(best), query)), ids.take(pa.array(best)), pa.array(scores)]
                        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return shards.mapInArrow(search, "query long, doc_id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each query.

    Terms are runs of ASCII letters, ASCII digits and all other characters beyond
    ASCII; A-Z count as a-z.  Equal scores are ranked by ascending id, rows without
    an id last.  Null and empty texts hold no term, and a query without terms has no
    result.  Repeated queries are answered each, and a repeated document can take
    several ranks.  The queries pass through the driver in blocks.
    """
    asked = materialize(text_rows(queries, item_id=query_id_col, text=query_text_col), "queries")
    results = None
    last = None
    while True:
        later = asked if last is None else asked.where(F.col("row") > last)
        block = later.orderBy("row").limit(QUERIES_AT_ONCE).select("row", F.col("text").cast("binary").alias("text")).collect()
        if results is None or block:
            found = answer(docs, [(q.row, {*terms_of(q.text and bytes(q.text))}) for q in block], k, id_col, text_col)
            results = found if results is None else results.union(found)
        if len(block) < QUERIES_AT_ONCE:
            break
        last = block[-1].row
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select(F.col("row").alias("query"), "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def answer(docs: DataFrame, queries: list[tuple[int, set[bytes]]], k: int, id_col: str, text_col: str) -> DataFrame:
    """``query, doc_id, score`` for one block of queries, with at least the ``k`` best documents of each."""
    # Numbers start at one, as zero means unknown.
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*(terms for _, terms in queries))), 1)}
    rows = materialize(term_rows(docs, vocabulary, id_col, text_col), "terms")
    total = rows.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = dict(rows.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weights = {t: term_weight(total.docs, n) for t, n in holding.items()}
    grouped = [(query, paired([t for term in terms if (t := vocabulary[term]) in weights], weights)) for query, terms in queries]
    pairs = {g for _, groups in grouped for g in groups if len(g) == 2}
    shards = materialize(index_shards(rows, weights, pairs, total.docs, max(1, total.terms)), "shards")
    return search_shards(shards, grouped, k)


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return ranked_search(read_text_table(spark, folder, "documents"), read_text_table(spark, folder, "benchmark"))
