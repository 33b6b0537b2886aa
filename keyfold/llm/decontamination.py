"""Benchmark decontamination: find documents that hold a benchmark item, whole or nearly so.

Texts are compared by their shingles of five words in small letters.  A window as
long as an item slides over the document, and its SimHash fingerprint is looked
up among those of the items of that length.  The index splits the 64 bits into four
blocks: two fingerprints at most ``RADIUS`` bits apart differ by at most a
quarter of that in one block, so marking all block values that near an item's
finds every pair within the radius.  The pairs found are compared exactly, with
shingles weighted by how often they occur.

An item is only looked for where a document has enough of its shingles for the
similarity, which loses nothing and skips most of the text.  Items with fewer than
five words have no shingle and are compared by all their words.  An item that is longer than the document is compared with
all of it, as long as the difference in length leaves room for the similarity.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows, window_codes, word_codes

WIDTH = 5
PUNCTUATION = string.punctuation.encode()
RADIUS = 19
BLOCKS = 4
#: Items that are searched for, and held by a worker, at a time.
ITEM_BLOCK = 20_000


def plain_words(text: str) -> np.ndarray:
    """Codes of the words in small letters, without punctuation."""
    return word_codes(text.lower().encode().translate(None, PUNCTUATION).split())


def fingerprints(codes: np.ndarray, length: int) -> np.ndarray:
    """The 64-bit SimHash of each window of ``length`` shingles."""
    bits = np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1)
    ones = np.zeros((len(codes) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=ones[1:])
    return np.packbits(2 * (ones[length:] - ones[:-length]) > length, axis=1).view(np.uint64).ravel()


def near_values(radius: int, bits: int = 64 // BLOCKS) -> np.ndarray:
    """All numbers of ``bits`` bits with at most ``radius`` ones."""
    return np.array([sum(1 << b for b in chosen) for k in range(radius + 1) for chosen in combinations(range(bits), k)], np.uint16)


def similarity(window: np.ndarray, item: Counter) -> float:
    """Weighted Jaccard similarity, each shingle weighing as often as it occurs."""
    own = Counter(window.tolist())
    shared = sum((own & item).values())
    return shared / (own.total() + item.total() - shared)


class LengthIndex:
    """The items of one length in shingles, found by fingerprint."""

    def __init__(self, items: list[tuple[object, np.ndarray]]) -> None:
        self.items = [(item_id, Counter(codes.tolist())) for item_id, codes in items]
        self.length = len(items[0][1])
        self.prints = np.array([fingerprints(codes, self.length)[0] for _, codes in items], np.uint64)
        self.near = np.zeros((BLOCKS, 1 << 64 // BLOCKS), bool)
        flips = near_values(RADIUS // BLOCKS)
        for k, values in enumerate(self.prints.view(np.uint16).reshape(-1, BLOCKS).T):
            self.near[k, (values[:, None] ^ flips).ravel()] = True

    def search(self, codes: np.ndarray, chosen: list[int]) -> Iterator[tuple[int, int]]:
        """``(start, item)`` of the windows within the radius of a chosen item; fewer shingles than its own are one window."""
        found = fingerprints(codes, min(self.length, len(codes)))
        parts = found.view(np.uint16).reshape(-1, BLOCKS)
        at = np.flatnonzero(np.logical_or.reduce([self.near[k, parts[:, k]] for k in range(BLOCKS)]))
        for item in chosen:
            for start in at[np.bitwise_count(found[at] ^ self.prints[item]) <= RADIUS]:
                yield int(start), item


class ItemIndex:
    """Items by their shingles, and those with fewer than ``WIDTH`` words by all their words."""

    def __init__(self, items: list[tuple[object, str]], least: float) -> None:
        by_length: dict[int, list] = {}
        self.short: dict[int, dict[int, list]] = {}
        self.least = least
        for item_id, text in items:
            words = plain_words(text)
            if len(words) >= WIDTH:
                by_length.setdefault(len(words) - WIDTH + 1, []).append((item_id, window_codes(words, WIDTH)))
            elif len(words):
                self.short.setdefault(len(words), {}).setdefault(int(window_codes(words, len(words))[0]), []).append(item_id)
        self.lengths = [LengthIndex(group) for _, group in sorted(by_length.items())]
        #: For each item its length's index and its place there.
        self.places = [(index, k) for index in self.lengths for k in range(len(index.items))]
        own = [np.fromiter(index.items[k][1], np.uint64) for index, k in self.places]
        # A window may miss at most this share of the item's shingles.
        self.needed = np.array([max(1, len(codes) - int((1 - least) * index.length + 1e-9)) for codes, (index, _) in zip(own, self.places, strict=True)], np.int64)
        codes = np.concatenate([*own, np.empty(0, np.uint64)])
        order = np.argsort(codes, kind="stable")
        self.holders = np.repeat(np.arange(len(own)), [len(c) for c in own])[order]
        self.known, self.first = np.unique(codes[order], return_index=True)
        self.first = np.append(self.first, len(codes))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.known & np.uint64(len(self.maybe) - 1)] = True

    def regions(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """The parts of a document that windows around shared shingles can reach, and the items that may be there."""
        at = np.flatnonzero(self.maybe[codes & np.uint64(len(self.maybe) - 1)])
        if len(at):
            nearest = np.minimum(np.searchsorted(self.known, codes[at]), len(self.known) - 1)
            same = self.known[nearest] == codes[at]
            at, nearest = at[same], nearest[same]
        if len(at):
            reach = self.lengths[-1].length
            cuts = np.flatnonzero(np.diff(at) > 2 * reach) + 1
            for part, shared in zip(np.split(at, cuts), np.split(nearest, cuts), strict=True):
                held = np.concatenate([self.holders[self.first[k] : self.first[k + 1]] for k in np.unique(shared)])
                items, often = np.unique(held, return_counts=True)
                yield max(0, int(part[0]) - reach), min(len(codes), int(part[-1]) + reach + 1), items[often >= self.needed[items]]

    def matches(self, text: str) -> list[tuple[object, float, int, int]]:
        """For each item found: its id, the best similarity, and that window's first word and number of words."""
        words, best = plain_words(text), {}
        for width, held in self.short.items():
            codes = window_codes(words, width)
            for start in np.flatnonzero(np.isin(codes, np.fromiter(held, np.uint64))).tolist():
                for item_id in held[int(codes[start])]:
                    best.setdefault(item_id, (1.0, start, width))
        codes = window_codes(words, WIDTH)
        for begin, end, items in self.regions(codes):
            chosen: dict[LengthIndex, list[int]] = {}
            for index, k in (self.places[item] for item in items.tolist()):
                # A part shorter than an item is the whole document.
                if (end - begin) / index.length >= self.least:
                    chosen.setdefault(index, []).append(k)
            for index, places in chosen.items():
                for start, item in index.search(codes[begin:end], places):
                    item_id, counts = index.items[item]
                    start += begin
                    window = codes[start : start + index.length]
                    score = similarity(window, counts)
                    if score >= self.least and score > best.get(item_id, (0,))[0]:
                        best[item_id] = score, start, len(window) + WIDTH - 1
        return [(item_id, *found) for item_id, found in best.items()]


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least: float = 0.8,
) -> DataFrame:
    """``row, doc_id, item_id, similarity, start_word, n_words`` for each item that a document holds.

    ``row`` numbers the input rows, so repeated and null ids stay apart.  Null
    and empty texts hold nothing, and items without a word are in no document.
    An item with fewer than five words is found where all its words stand in
    their order.  The items come in blocks of ``ITEM_BLOCK``,
    each with a pass over the documents, so a worker never holds more.
    """
    rows = text_rows(docs, doc_id=id_col, text=text_col)
    items = benchmark.select(F.col(f"`{item_id_col}`").alias("item_id"), F.col(f"`{item_text_col}`").alias("text"))
    kinds = [rows.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"row long, doc_id {kinds[0]}, item_id {kinds[1]}, similarity double, start_word long, n_words long"

    def pass_over(block: list[tuple[object, str]]) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast({"items": block})

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = held.value.get("index")
            if index is None:
                index = held.value["index"] = ItemIndex(held.value["items"], least)
            for batch in batches:
                texts = batch.column("text").to_pylist()
                found = [(at, *match) for at, text in enumerate(texts) if text for match in index.matches(text)]
                at, ids, scores, starts, lengths = zip(*found, strict=True) if found else [()] * 5
                taken = pa.array(at, pa.int64())
                item_ids = pa.array(ids) if ids else pa.array([], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(taken), batch.column("doc_id").take(taken), item_ids, pa.array(scores, pa.float64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                    ["row", "doc_id", "item_id", "similarity", "start_word", "n_words"],
                )

        return rows.mapInArrow(search, schema)

    source = ((x.item_id, x.text or "") for x in items.toLocalIterator())
    passes = [pass_over(block) for block in iter(lambda: [*islice(source, ITEM_BLOCK)], [])]
    return reduce(DataFrame.union, passes or [pass_over([])])


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    docs, benchmark = (read_text_table(spark, folder, name) for name in ("documents", "benchmark"))
    return contaminated(docs, benchmark).drop("row")
