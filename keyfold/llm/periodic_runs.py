"""Periodic runs of words in whole texts, found with string synchronising sets.

A run is a stretch in which words ``q`` apart are equal, long enough to show the
smallest such period ``q`` at least four times, and not extendable.

All texts of a batch are one row of word numbers, with a number of its own after
each text, so no run crosses texts.  Periods up to three are found by comparing the
row with itself.  Longer ones are found scale by scale, for periods from ``a`` to
``2 * a``, with ``a`` a power of two:

* A position is selected if the hash of its next ``a`` words is the least in the
  window of ``a + 1`` positions that begins or ends there.  What is selected depends
  on the next ``2 * a`` words alone, so a run selects the same places in each of its
  periods, and at least one.
* Stretches inside runs of a much smaller period, known from earlier scales, are
  left out.  They would select a place in every small period.
* Two neighbouring selected positions with the same ``2 * a`` next words propose
  their distance as a period.  In a run of period ``q`` they lie exactly ``q`` apart.
  The proposal is then checked and extended word by word.

A scale looks only at texts that can hold four of its periods, so short texts leave
the row early.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.common import mixed

REPEATS, SHORTEST = 4, 6
#: Periods found by direct comparison.
DIRECT = 3
#: Words searched together, more only for a longer text.
WORDS_AT_ONCE = 1_000_000
FARTHEST = np.uint64(0xFFFFFFFFFFFFFFFF)
Runs = np.ndarray  # columns: start, end, period


def stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``equal`` holds."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], equal, [False]]).view(np.int8)))
    return edges[::2], edges[1::2]


def direct_runs(words: np.ndarray) -> Runs:
    """Runs of the periods up to ``DIRECT``."""
    found = []
    for q in range(1, DIRECT + 1):
        starts, ends = stretches(words[q:] == words[:-q])
        long = ends + q - starts >= max(SHORTEST, REPEATS * q)
        starts, ends = starts[long], ends[long] + q
        # A stretch of one repeated word has period one only.
        own = np.full(len(starts), q == 1)
        for k in range(1, q):
            own |= words[starts] != words[starts + k]
        found.append(np.stack([starts[own], ends[own], np.full(own.sum(), q)], axis=1))
    return np.concatenate(found)


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on, in constant time a place."""
    n = len(values) - width + 1
    rows = -(-len(values) // width)
    table = np.full(rows * width, FARTHEST)
    table[: len(values)] = values
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def proposals(hashes: np.ndarray, a: int, omitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and periods from ``a`` to ``2 * a`` proposed by pairs of equal contexts."""
    values = np.where(omitted, FARTHEST, hashes)
    least = least_in_window(values, a + 1)
    n = min(len(least), len(hashes) - a)
    chosen = ((values[:n] == least[:n]) | (values[a : a + n] == least[:n])) & (least[:n] != FARTHEST)
    places = np.flatnonzero(chosen)
    contexts = mixed(hashes[places] * np.uint64(3) + hashes[places + a])
    order = np.argsort(contexts, kind="stable")
    places, contexts = places[order], contexts[order]
    apart = np.diff(places)
    near = np.flatnonzero((contexts[1:] == contexts[:-1]) & (apart >= a) & (apart < 2 * a))
    return places[near], apart[near]


def extend(words: np.ndarray, place: int, q: int) -> tuple[int, int]:
    """The greatest stretch around ``place`` in which words ``q`` apart are equal; each step looks twice as far."""
    end, step = place, 64
    while end + q < len(words):
        part = words[end : end + step]
        other = words[end + q : end + q + step]
        differs = np.flatnonzero(part[: len(other)] != other)
        if len(differs):
            end += int(differs[0])
            break
        end, step = end + len(other), 2 * step
    start, step = place, 64
    while start > 0:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + q : start + q])
        if len(differs):
            start = low + int(differs[-1]) + 1
            break
        start, step = low, 2 * step
    return start, end + q


def find_runs(words: np.ndarray, lengths: np.ndarray) -> Runs:
    """All runs of a row of texts.  ``lengths`` counts each text's words and its end mark, the longest text first."""
    runs = direct_runs(words) if len(words) > DIRECT else np.empty((0, 3), np.int64)
    hashes, a = mixed(words.view(np.uint64)), 1
    ends = np.cumsum(lengths)
    while True:
        fitting = np.searchsorted(-lengths, -REPEATS * 2 * a, side="left")  # texts with more than 8a words, mark included
        if fitting == 0:
            return runs
        # Windows of 2a words from those of a words, over the texts that can still hold a run.
        hashes = hashes[: ends[fitting - 1]]
        hashes = mixed(hashes[:-a] * np.uint64(3) + hashes[a:])
        a *= 2
        if a <= DIRECT:
            continue
        covered = np.zeros(len(hashes) + 1, np.int64)
        small = runs[(runs[:, 2] * REPEATS <= a) & (runs[:, 1] - runs[:, 0] >= a) & (runs[:, 0] < len(hashes))]
        np.add.at(covered, small[:, 0], 1)
        np.subtract.at(covered, np.minimum(small[:, 1] - a + 1, len(hashes)), 1)
        found, last_period, last_end = [], 0, 0
        places, periods = proposals(hashes, a, np.cumsum(covered[:-1]) > 0)
        order = np.lexsort([places, periods])
        for place, q in zip(places[order].tolist(), periods[order].tolist(), strict=True):
            if q == last_period and place < last_end - q:
                continue
            start, end = extend(words, place, q)
            last_period, last_end = q, end
            if end - start >= REPEATS * q:
                found.append((start, end, q))
        if found:
            runs = np.concatenate([runs, np.array(found, np.int64)])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row.

    Words are what ASCII white space separates.  ``runs`` lists ``start, length,
    period`` in words, by start and then period.  ``collapsed`` is the text without
    the words that repeat a run's first period, joined by single blanks.  Null and
    empty texts have no words and no runs.  Repeated and null ids keep a row each.
    """

    def search(texts: list[bytes | None]) -> tuple[list[int], list[np.ndarray], list[str]]:
        split = [(text or b"").split() for text in texts]
        order = sorted(range(len(split)), key=lambda k: -len(split[k]))
        numbers = defaultdict(count().__next__)
        marks = count(-1, -1)
        row = np.fromiter((n for k in order for n in (*map(numbers.__getitem__, split[k]), next(marks))), np.int64)
        lengths = np.array([len(split[k]) + 1 for k in order])
        runs = find_runs(row, lengths)
        runs = runs[np.lexsort([runs[:, 2], runs[:, 0]])]
        begins = np.concatenate([[0], np.cumsum(lengths)])
        cuts = np.searchsorted(runs[:, 0], begins)
        own, collapsed = [runs[:0]] * len(split), [""] * len(split)
        for at, k in enumerate(order):
            words = split[k]
            if cuts[at] < cuts[at + 1]:
                own[k] = runs[cuts[at] : cuts[at + 1]] - np.array([begins[at], begins[at], 0])
                gone = np.zeros(len(words) + 1, np.int64)
                np.add.at(gone, own[k][:, 0] + own[k][:, 2], 1)
                np.subtract.at(gone, own[k][:, 1], 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            collapsed[k] = b" ".join(words).decode()
        return [len(words) for words in split], own, collapsed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            sizes = np.cumsum([len(t) for t in texts.to_pylist() if t is not None] or [0])
            step = max(1, int(len(texts) * WORDS_AT_ONCE * 6 / max(1, sizes[-1])))
            for low in range(0, len(texts), step):
                n_words, runs, collapsed = search(texts.slice(low, step).to_pylist())
                flat = np.concatenate(runs)
                offsets = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
                fields = [pa.array(flat[:, 0]), pa.array(flat[:, 1] - flat[:, 0]), pa.array(flat[:, 2])]
                found = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
                columns = [batch.column("doc_id").slice(low, step), pa.array(n_words, pa.int64()), found, pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs_type = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(run, f"doc_id {id_type}, n_words long, runs {runs_type}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per text: the number of runs, the longest one (the first of equals, then the shorter period), and digests of runs and collapsed text."""
    longest = F.get(F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("rest"), r["start"].alias("start"), r["period"].alias("period")))), 0)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    listed = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed")
    length = -F.col("longest.rest")
    return listed.select(
        "doc_id",
        "n_runs",
        "longest.start",
        length.alias("length"),
        "longest.period",
        F.expr("(1000 * -longest.rest) div longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
