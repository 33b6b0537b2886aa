"""Removal of passages that an earlier document already holds, word for word.

A repeat is a run of ``WINDOW`` words that also stands in a document with a smaller
id.  Any such run contains a whole block of ``ANCHOR`` words from a document cut into
non-overlapping blocks, because ``WINDOW >= 2 * ANCHOR - 1``.

1. The blocks of all documents form the index, and every rolling window of
   ``ANCHOR`` words is a probe.  Hits mark their place in both documents.
2. Hits are extended to exact repeats: the windows of ``WINDOW`` words around them
   are compared by 64-bit code.  Overlapping repeated windows join to maximal
   repeats, whose words are removed.

Windows are dealt to buckets by their code.  They travel packed, a few bytes each,
and the answers come back as one bit per window.  A passage in a third of all
documents adds one entry per document to the buckets of its windows, not pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import covered, read_text_table, text_rows, window_codes, word_codes

WINDOW, ANCHOR = 13, 7
#: Documents whose windows fill a bucket, on average; windows that are packed at a time.
BUCKET_ROWS, PACKED = 6000, 1_500_000
LAST = np.iinfo(np.int64).max
Batches = Iterator[pa.RecordBatch]


def anchor_values(codes: np.ndarray) -> np.ndarray:
    """The upper bits of the code of each window; the lowest bit marks the blocks of the index."""
    values = (codes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    values[np.arange(len(codes)) % ANCHOR != 0] ^= np.uint32(1)
    return values


def bucket_of(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (codes % np.uint64(buckets)).astype(np.uint16 if buckets <= 1 << 16 else np.int64)


def marked(codes: np.ndarray, answers: list[dict] | None, buckets: int) -> np.ndarray:
    """Which windows of a document the answers mark; they follow the order of the windows in each bucket."""
    marks = np.zeros(len(codes), bool)
    if answers and len(codes):
        bucket = bucket_of(codes, buckets)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=buckets))
        for answer in answers:
            k = answer["bucket"]
            at = order[ends[k - 1] if k else 0 : ends[k]]
            marks[at] = np.unpackbits(np.frombuffer(answer["bits"], np.uint8), count=len(at))
    return marks


def around_anchors(words: list[bytes], answers: list[dict] | None, buckets: int) -> np.ndarray:
    """Places of the windows of ``WINDOW`` words that contain a hit."""
    hits = marked(window_codes(word_codes(words), ANCHOR), answers, buckets)
    total = np.concatenate([[0], np.cumsum(hits)])
    inside = WINDOW - ANCHOR + 1
    return np.flatnonzero(total[inside:] > total[:-inside]) if len(total) > inside else np.empty(0, np.int64)


def pack(codes_of: Callable[[list[bytes], list[dict] | None], np.ndarray], buckets: int, values_of: Callable[[np.ndarray], np.ndarray]) -> Callable[[Batches], Batches]:
    """Deals the windows of documents to buckets: a row per bucket with ids, counts and values."""

    def flush(ids: list[int], tags: list[int], codes: list[np.ndarray]) -> pa.RecordBatch:
        bucket = bucket_of(np.concatenate(codes), buckets)
        owner = np.repeat(np.arange(len(ids), dtype=np.int64), [len(c) for c in codes])
        order = np.argsort(bucket, kind="stable")
        bucket, owner, values = bucket[order].astype(np.int64), owner[order], np.concatenate([*map(values_of, codes)])[order]
        runs = np.concatenate([[0], np.flatnonzero((np.diff(bucket) != 0) | (np.diff(owner) != 0)) + 1, [len(bucket)]])
        starts, counts = runs[:-1], np.diff(runs).astype(np.int32)
        firsts = np.concatenate([[0], np.flatnonzero(np.diff(bucket[starts])) + 1, [len(starts)]])
        ids_of, tags_of = np.array(ids, np.int64)[owner[starts]], np.array(tags, np.uint32)[owner[starts]]
        rows = [(int(bucket[starts[a]]), ids_of[a:b].tobytes(), tags_of[a:b].tobytes(), counts[a:b].tobytes(), values[runs[a] : runs[b]].tobytes()) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "ids", "tags", "counts", "values"])

    def run(batches: Batches) -> Batches:
        held, n = ([], [], []), 0
        for batch in batches:
            for place, text, answers in zip(*texts_and_answers(batch, "place"), strict=True):
                codes = codes_of((text or b"").split(), answers)
                if len(codes):
                    for column, value in zip(held, (place, zlib.crc32(text), codes), strict=True):
                        column.append(value)
                    n += len(codes)
                if n >= PACKED:
                    yield flush(*held)
                    held, n = ([], [], []), 0
        if n:
            yield flush(*held)

    return run


def by_bucket(batches: Batches, kind: type) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket, ids, tags, counts and values of all rows of each bucket; rows come sorted by bucket."""
    bucket, rows = None, []

    def joined() -> tuple:
        parts = zip(*rows, strict=True)
        return bucket, *(np.frombuffer(b"".join(part), t) for part, t in zip(parts, (np.int64, np.uint32, np.int32, kind), strict=True))

    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != bucket and rows:
                yield joined()
                rows = []
            bucket = key
            rows.append(row)
    if rows:
        yield joined()


def equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the values, the start of each run of equal ones, and the run of each place."""
    order = np.argsort(values)
    changes = np.diff(values[order]) != 0
    starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
    return order, starts, np.concatenate([[0], np.cumsum(changes)])


def texts_and_answers(batch: pa.RecordBatch, key: str) -> tuple[list, list, list]:
    return batch.column(key).to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("answers").to_pylist()


def anchor_hits(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Windows that are a block of an earlier document, and blocks that a later one holds."""
    order, starts, run = equal_runs(values >> np.uint32(1))
    place, is_block = places[order], (values[order] & np.uint32(1)).astype(bool)
    first_block = np.minimum.reduceat(np.where(is_block, place, LAST), starts)[run]
    last_probe = np.maximum.reduceat(place, starts)[run]
    hits = np.empty(len(values), bool)
    hits[order] = (first_block < place) | (is_block & (last_probe > place))
    return hits


def repeats(places: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Windows that an earlier document also has."""
    order, starts, run = equal_runs(values)
    found = np.empty(len(values), bool)
    found[order] = np.minimum.reduceat(places[order], starts)[run] < places[order]
    return found


def answer(judge: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: type, parts: int) -> Callable[[Batches], Batches]:
    """A bit for each window, packed by document, then by the part that the document belongs to."""

    def run(batches: Batches) -> Batches:
        for bucket, ids, tags, counts, values in by_bucket(batches, kind):
            marks = judge(np.repeat(ids, counts), values)
            ends = np.cumsum(counts)
            some = np.flatnonzero(np.logical_or.reduceat(marks, ends - counts))
            some = some[np.argsort(ids[some] % parts, kind="stable")]
            part = ids[some] % parts
            for own in np.split(some, np.flatnonzero(np.diff(part)) + 1) if len(some) else []:
                bits = [np.packbits(marks[ends[k] - counts[k] : ends[k]]).tobytes() for k in own]
                row = (ids[own[0]] % parts, bucket, ids[own].tobytes(), tags[own].tobytes(), np.array([*map(len, bits)], np.int32).tobytes(), b"".join(bits))
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "bucket", "ids", "tags", "sizes", "bits"])

    return run


def gather(batches: Batches) -> Batches:
    """The answers of all buckets for each document of a part; rows come sorted by part."""
    part, held = None, {}

    def rows() -> pa.RecordBatch:
        places, tags = zip(*held, strict=True) if held else ((), ())
        kind = pa.list_(pa.struct([("bucket", pa.int64()), ("bits", pa.binary())]))
        return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(tags, pa.int64()), pa.array([*held.values()], kind)], ["place", "tag", "answers"])

    for batch in batches:
        for key, bucket, ids, tags, sizes, bits in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if key != part:
                yield rows()
                part, held = key, {}
            ends = np.cumsum(np.frombuffer(sizes, np.int32)).tolist()
            owners = zip(np.frombuffer(ids, np.int64).tolist(), np.frombuffer(tags, np.uint32).tolist(), strict=True)
            for owner, begin, end in zip(owners, [0, *ends], ends, strict=False):
                held.setdefault(owner, []).append({"bucket": bucket, "bits": bits[begin:end]})
    yield rows()


def without_repeats(text: bytes, answers: list[dict] | None, repeats: list[dict] | None, buckets: int) -> tuple[int, int, bytes]:
    """The number of words, of removed words, and the text that is left, its words joined by one blank."""
    words = text.split()
    if not repeats:
        return len(words), 0, b" ".join(words)
    near = around_anchors(words, answers, buckets)
    codes = window_codes(word_codes(words), WINDOW)
    starts = np.zeros(len(codes), bool)
    starts[near] = marked(codes[near], repeats, buckets)
    removed = covered(starts, WINDOW, len(words))
    return len(words), int(removed.sum()), b" ".join([w for w, gone in zip(words, removed.tolist(), strict=True) if not gone])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for each row.

    Ids are integers.  A null text has no words.  Rows with the same id never
    remove each other's words.  Rows without an id come after all others.
    """
    rows = text_rows(docs, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = rows.select("doc_id", F.coalesce("doc_id", F.lit(int(LAST))).alias("place"), F.crc32(F.coalesce("text", F.lit(""))).alias("tag"), "text")
    buckets = max(1, -(-docs.count() // BUCKET_ROWS))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def asked(texts: DataFrame, codes_of: Callable, values_of: Callable, judge: Callable, kind: type) -> DataFrame:
        """The answers to the windows of each text."""
        dealt = texts.select("doc_id", "place", "text", "answers").mapInArrow(pack(codes_of, buckets, values_of), "bucket long, ids binary, tags binary, counts binary, values binary")
        found = dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer(judge, kind, parts), "part long, bucket long, ids binary, tags binary, sizes binary, bits binary")
        return found.repartition("part").sortWithinPartitions("part").mapInArrow(gather, "place long, tag long, answers array<struct<bucket: long, bits: binary>>")

    def anchors(words: list[bytes], answers: None) -> np.ndarray:
        return window_codes(word_codes(words), ANCHOR)

    def extended(words: list[bytes], answers: list[dict] | None) -> np.ndarray:
        return window_codes(word_codes(words), WINDOW)[around_anchors(words, answers, buckets)] if answers else np.empty(0, np.uint64)

    def finish(batches: Batches) -> Batches:
        for batch in batches:
            _, texts, answers = texts_and_answers(batch, "doc_id")
            found = [without_repeats(t or b"", a, r, buckets) for t, a, r in zip(texts, answers, batch.column("repeats").to_pylist(), strict=True)]
            n_words, n_removed, kept = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    no_answers = rows.withColumn("answers", F.lit(None).cast("array<struct<bucket: long, bits: binary>>"))
    # Both joins have the same keys, and both sides read the same columns, so the texts are shuffled once.
    anchored = rows.join(asked(no_answers, anchors, anchor_values, anchor_hits, np.uint32), ["place", "tag"], "left")
    found = asked(anchored, extended, np.asarray, repeats, np.uint64).withColumnRenamed("answers", "repeats")
    searched = anchored.join(found, ["place", "tag"], "left").select("doc_id", "text", "answers", "repeats")
    return searched.mapInArrow(finish, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a digest of what is left of each document."""
    kept = remove_repeats(read_text_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
