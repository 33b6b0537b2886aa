"""Near-duplicate groups by MinHash bands, odd sketches and exact set comparison.

A document's set are its distinct shingles.  Documents with equal sets are one node
from the start, so copies cost one row each.  The rest happens in three steps.

1. Every set gets ``BANDS * ROWS`` MinHash samples.  Sets that agree in all samples
   of a band meet in a bucket.  At a similarity of 0.8 two sets miss each other in
   every band once in 300,000 cases.
2. The samples are also folded into a parity bitmap, the odd sketch: the bits that
   differ between two sketches tell the similarity.  Buckets are read as streams.
   A member close to an earlier leader is represented by it, others become leaders,
   and each member is tied to all leaders that one of its links could be near to.
   Memory holds leaders only, and no pairs of a large group of copies are listed.
3. The tied sets form clusters that contain every link.  Inside a cluster the full
   sets are compared from member to member until each group is complete.  Clusters
   beyond ``BLOCK`` documents are split, and each pair of blocks is compared apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import connected_groups, read_text_table, text_rows, window_codes, word_codes
from keyfold.session import materialize

BANDS, ROWS = 24, 4
SKETCH_BITS = 256
#: Similarity by sketch from which a leader stands for a set, and from which both are tied.
REPRESENTED, TIED = 0.9, 0.45
#: Documents of a cluster that are compared in one task, at most twice as many.
BLOCK = 2000
#: Size of the bitmap that tells which texts a comparison needs.
MARK_BITS = 1 << 26
ADD, TIMES = np.random.default_rng(20).integers(0, 1 << 63, (2, BANDS * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
CAPITALS = bytes(range(256)).lower()
#: Puts the samples of each band before the band's number.
ORDER = np.concatenate([[*range(b * ROWS, (b + 1) * ROWS), BANDS * ROWS + b] for b in range(BANDS)])


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Codes of the distinct shingles of a text, A-Z as a-z; of all its words if they are fewer."""
    codes = word_codes((text or b"").translate(CAPITALS).split())
    return np.unique(window_codes(codes, min(width, len(codes)))) if len(codes) else codes


def samples(codes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set, taken in slices to bound the memory."""
    lowest = np.full(len(ADD), np.iinfo(np.uint64).max)
    for k in range(0, len(codes), 4096):
        lowest = np.minimum(lowest, ((codes[k : k + 4096, None] ^ ADD) * TIMES).min(axis=0))
    return lowest


def odd_sketch(lowest: np.ndarray) -> bytes:
    """A bitmap in which each sample flips one bit."""
    places = ((lowest ^ (lowest >> np.uint64(31))) * TIMES) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def differing_bits(similarity: float) -> float:
    """How many bits of two sketches differ on average at this similarity."""
    changed = 2 * len(ADD) * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** changed)


def ties(sketches: np.ndarray, leaders: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each leader, the members tied to it.  ``leaders`` holds earlier ones and gets the new ones."""
    represented = np.zeros(len(sketches), bool)
    near, far = differing_bits(REPRESENTED), differing_bits(TIED)
    known, at = len(leaders), 0
    represented[:known] = True
    while True:
        if at < known:
            leader = leaders[at]
        elif len(open_places := np.flatnonzero(~represented)):
            leader = int(open_places[0])
            leaders.append(leader)
        else:
            return
        at += 1
        apart = np.bitwise_count(sketches ^ sketches[leader]).sum(axis=1)
        represented |= apart <= near
        represented[leader] = True
        yield leader, np.flatnonzero(apart <= far)


def tied_groups(sketches: np.ndarray, leaders: list[int]) -> np.ndarray:
    """For each member the first one that ties lead to, so a bucket gives a row per member and no more."""
    group = np.arange(len(sketches))
    for _, members in ties(sketches, leaders):
        joined = np.unique(group[members])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group


def tie_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties between the members of each bucket; rows come sorted by ``bucket``."""
    held_bucket, held_nodes, held_sketches = None, np.empty(0, np.int64), np.empty((0, SKETCH_BITS // 64), np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets, nodes = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("bucket", "node"))
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)
        cuts = np.flatnonzero(np.diff(buckets)) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(buckets)]])
        left, right = [], []
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            goes_on, last = buckets[start] == held_bucket and start == 0, end == len(buckets)
            if end - start == 1 and not goes_on and not last:
                continue
            own, bits = nodes[start:end], sketches[start:end]
            leaders: list[int] = []
            if goes_on:
                own, bits = np.concatenate([held_nodes, own]), np.concatenate([held_sketches, bits])
                leaders = [*range(len(held_nodes))]
            left.append(own[tied_groups(bits, leaders)])
            right.append(own)
            if last:
                held_bucket, held_nodes, held_sketches = buckets[start], own[leaders], bits[leaders]
        if left:
            a, b = np.concatenate(left), np.concatenate(right)
            pairs = np.unique(np.stack([a, b])[:, a != b], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def exact_groups(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the place of the first one it is linked with, directly or through others."""
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, first = owners[order], np.concatenate([[0], np.cumsum(np.bincount(codes))])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    group = np.full(len(sets), -1)
    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start], waiting = start, [start]
        while waiting and (group < 0).any():
            at = waiting.pop()
            own = codes[begins[at] : begins[at + 1]]
            shared = np.bincount(np.concatenate([holders[first[c] : first[c + 1]] for c in own]), minlength=len(sets))
            linked = np.flatnonzero((group < 0) & (100 * shared >= percent * (sizes[at] + sizes - shared)))
            group[linked] = start
            waiting.extend(linked.tolist())
    return group.tolist()


def only_marked(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose key occurs in ``wanted``, and a few others, without a shuffle of ``rows``.

    The wanted keys mark bits in a bitmap of a fixed size, 8 MB, which is broadcast.
    """
    place = F.pmod(F.xxhash64(key), F.lit(MARK_BITS))
    marks = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
    placed = rows.withColumns({"part": F.bitmap_bucket_number(place), "bit": F.bitmap_bit_position(place)})
    byte = F.conv(F.hex(F.expr("substring(marks, int(bit div 8) + 1, 1)")), 16, 10).cast("int")
    marked = F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1
    return placed.join(F.broadcast(marks), "part").where(marked).select(*rows.columns)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row.

    Two documents are linked when their shared shingles make up at least
    ``percent`` of all theirs.  ``component_id`` is the smallest id that links
    lead to, ``kept`` marks the document that carries it.  Ids are integers.
    Null and empty texts are linked with nothing.  Rows with the same id count
    as one document.  A row without an id takes part in no link and is kept.
    """
    rows = text_rows(docs, doc_id=id_col, text=text_col).withColumn("doc_id", F.col("doc_id").cast("long"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                codes = shingle_set(text, width)
                lowest = samples(codes)
                sizes.append(len(codes))
                keys.append(np.array([codes.sum(), (codes * (codes >> np.uint64(7) | np.uint64(1))).sum()], np.uint64).tobytes())
                bands.append(window_codes(np.concatenate([lowest, np.arange(BANDS, dtype=np.uint64)])[ORDER], ROWS + 1)[:: ROWS + 1].view(np.int64))
                sketches.append(odd_sketch(lowest))
            columns = [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "set_key", "buckets", "sketch"])

    signed = materialize(rows.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch binary"), "signatures")
    nodes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch"))
    met = nodes.select(F.explode("buckets").alias("bucket"), "node", "sketch").repartition("bucket").sortWithinPartitions("bucket", "node")
    clusters = connected_groups(met.mapInArrow(tie_buckets, "a long, b long"), "clusters")

    blocks = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.select("root", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("node", F.struct("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("task"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, members, sets = None, [], []

        def links() -> pa.RecordBatch:
            first = exact_groups(sets, percent) if len(sets) > 1 else []
            pairs = [(members[k], members[f]) for k, f in enumerate(first) if k != f]
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            for key, node, text in zip(*(batch.column(c).to_pylist() for c in ("task", "node")), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                if key != task:
                    yield links()
                    task, members, sets = key, [], []
                members.append(node)
                sets.append(shingle_set(text, width))
        yield links()

    texts = only_marked(rows.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("node"), "text"), clusters, "node")
    # The places grow with the documents, so they are never broadcast.
    compared = texts.join(placed.hint("merge"), "node").repartition("task").sortWithinPartitions("task", "node")
    groups = connected_groups(compared.mapInArrow(compare, "a long, b long"), "links")

    component = nodes.select("set_key", "node").join(groups, "node", "left").select("set_key", F.coalesce("root", "node").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(component, "set_key", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(read_text_table(spark, folder, "documents"), width=2)
