"""Toxicity scores from a support vector machine on a string-subsequence kernel.

Two words are alike by the subsequences of three characters they share, each
occurrence weighing less the further it is spread.  Gaps let the kernel see
through inserted characters and through endings: ``st-u-pid`` stays close to
``stupid``.  Landmark words span a low-rank approximation of the kernel (Nyström), in
which the machine is linear.

The machine is trained on labelled texts.  A text is as toxic as its worst word, so
each toxic text is represented by the word that speaks most for its label, and a clean
text by all its words.  Which word that is, is judged by the labels of all texts at
first, and then by the machine itself, which finds insults spelled in a way of their own.

Since the kernel is an inner product, the trained machine folds into one weight
for each character triple.  A text is judged by its two worst words; a logistic curve
turns them into a probability.  A worker remembers the values of the words it has met.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table

#: A subsequence spreads over at most this many characters after its first one.
SPREAD = 5
DECAY = 0.7
GAPS = [(j, k) for k in range(2, SPREAD + 1) for j in range(1, k)]
#: Labelled documents, toxic and clean, that the machine is trained on at most.
SAMPLE = {1: 1500, 0: 4000}
#: Landmark words of each kind to begin with, and how often misjudged words are added.
LANDMARKS, ROUNDS = 96, 3
#: How much a doubtful word has to speak for its label before the machine follows it.
RIDGE = 0.1
#: Bytes of words that a worker remembers before it starts again.
REMEMBERED_BYTES = 200 << 20
#: Symbols take six bits: letters, an edge mark, other characters, blanks, and a few that foreign letters share.
BITS = 6
ACCENTED = "àáâäçèéêëìíîïñòóôöùúûüß"
EDGE, OTHER, BLANK, FOREIGN = 50, 51, 63, 52


def symbol_table() -> np.ndarray:
    """The symbol of each character of the first plane: no case, look-alike digits as letters."""
    table = np.arange(1 << 16) % (BLANK - FOREIGN) + FOREIGN
    table[:0xC0] = OTHER
    for code, letter in enumerate("abcdefghijklmnopqrstuvwxyz" + ACCENTED, 1):
        table[[ord(letter), ord(letter.upper()[0])]] = code
    for digit, letter in zip("013457@$", "oieastas", strict=True):
        table[ord(digit)] = table[ord(letter)]
    table[[0x20, *range(0x09, 0x0E)]] = BLANK
    return table.astype(np.uint8)


SYMBOLS = symbol_table()


def symbols(text: str) -> np.ndarray:
    """Symbols of a text, with an edge mark on both sides of each word and blanks between."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    found = SYMBOLS[np.minimum(codes, len(SYMBOLS) - 1)]
    blank = found == BLANK
    first = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    last = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    places = np.concatenate([first, last])
    return np.insert(found, places, EDGE) if len(places) else found


def triples(marks: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each gap pattern: its weight, the code of the triple at each place, and whether it is in one word."""
    n = len(marks)
    wide = np.concatenate([marks, np.full(SPREAD, BLANK, np.uint8)]).astype(np.int32)
    inside = wide[:n] != BLANK
    for k in range(1, SPREAD + 1):
        inside = inside & (wide[k : k + n] != BLANK)
        for j in range(1, k):
            yield DECAY**k, (wide[:n] << BITS | wide[j : j + n]) << BITS | wide[k : k + n], inside


def least_norms(lengths: np.ndarray) -> np.ndarray:
    """The norm of the triple weights of a word of that length; repeated triples only add to it."""
    squares = sum(DECAY ** (2 * k) * np.maximum(lengths - k, 0) for _, k in GAPS)
    return np.sqrt(np.maximum(squares, DECAY**4))


def subsequences(word: str) -> tuple[np.ndarray, np.ndarray]:
    """The character triples of one word and their weights, of norm 1."""
    marks = symbols(word)
    if len(marks) <= 2:
        return np.empty(0, np.int64), np.empty(0)
    parts = [(codes[inside], weight) for weight, codes, inside in triples(marks)]
    codes, which = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    weights = np.bincount(which, np.concatenate([np.full(len(c), w) for c, w in parts]), len(codes))
    return codes, weights / max(1e-9, float(np.sqrt(weights @ weights)))


def spelled(words: list[str], columns: np.ndarray) -> np.ndarray:
    """A row for each word with its weights of the triples in ``columns``, which are in order."""
    out = np.zeros((len(words), len(columns) + 1), np.float32)
    for row, word in zip(out, words, strict=True):
        codes, weights = subsequences(word)
        at = np.searchsorted(columns, codes)
        at[columns[np.minimum(at, len(columns) - 1)] != codes] = len(columns)
        row[at] = weights
    return out[:, :-1]


def word_bounds(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The highest possible decision value of each word."""
    marks = symbols("\n".join(words))
    edges = np.flatnonzero(marks == EDGE)
    if not len(edges):
        return np.empty(0)
    values = np.zeros(len(marks), np.float32)
    for weight, codes, inside in triples(marks):
        values += np.float32(weight) * weights[codes] * inside
    starts, ends = edges[::2], edges[1::2] + 1
    return np.add.reduceat(values, starts) / least_norms(ends - starts) + weights[-1]


class WordValues:
    """Decision values of words: a bound for each, and the value itself where it can matter."""

    def __init__(self, weights: np.ndarray) -> None:
        self.weights, self.bounds, self.values, self.size = weights, {}, {}, 0

    def learn(self, texts: list[list[str]]) -> None:
        """Finds the bounds of all words of the texts.  Beyond a number of bytes, it forgets all others."""
        if self.size > REMEMBERED_BYTES:
            self.bounds, self.values, self.size = {}, {}, 0
        new = [*{word for words in texts for word in words if word not in self.bounds}]
        for low in range(0, len(new), 20_000):
            part = new[low : low + 20_000]
            self.bounds.update(zip(part, word_bounds(part, self.weights).tolist(), strict=True))
        self.size += sum(map(len, new)) + 200 * len(new)

    def value(self, word: str) -> float:
        if word not in self.values:
            codes, values = subsequences(word)
            self.values[word] = float(self.weights[codes] @ values + self.weights[-1])
        return self.values[word]

    def worst(self, words: list[str]) -> tuple[float, float, str]:
        """The two highest values among a text's words, -1 where there is no word, and the worst word.

        Words are tried from the highest bound on, until no other can be higher.
        """
        bounds = np.fromiter(map(self.bounds.__getitem__, words), np.float64, len(words))
        first, second, word = -1.0, -1.0, ""
        for k in np.argsort(-bounds, kind="stable").tolist():
            if bounds[k] <= second:
                break
            value = self.value(words[k])
            if value > first:
                first, second, word = value, first, words[k]
            else:
                second = max(second, value)
        return first, second, word


def fit_linear(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3, hinge: bool = True) -> np.ndarray:
    """Weights (the last is the offset) of a squared-hinge or a logistic classifier, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, keep = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])

    def loss(w: np.ndarray) -> float:
        margin = y * (x @ w)
        errors = np.maximum(1 - margin, 0) ** 2 / 2 if hinge else np.logaddexp(0, -margin)
        return float(errors @ cost + w @ keep @ w / 2)

    for _ in range(50):
        margin = y * (x @ w)
        if hinge:
            slope, bend = -y * np.maximum(1 - margin, 0) * cost, (margin < 1) * cost
        else:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, bend = -y * p * cost, p * (1 - p) * cost
        step = np.linalg.solve(x.T @ (x * bend[:, None]) + keep, x.T @ slope + keep @ w)
        before, size = loss(w), 1.0
        while size > 1e-6 and loss(w - size * step) > before:
            size /= 2
        w = w - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return w


def without_copies(texts: list[list[str]]) -> list[int]:
    """The places of texts that are no near copy of an earlier one.

    Copies of one toxic text would make all its words look like insults.  Two texts
    are near copies if they share half of their 16 lowest word-pair checksums.
    """
    holders, kept = defaultdict(list), []
    for k, words in enumerate(texts):
        lowest = set(sorted({crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:] or [""], strict=False)})[:16])
        shared = Counter(k for code in lowest for k in holders[code])
        if not shared or 2 * max(shared.values()) < len(lowest):
            kept.append(k)
            for code in lowest:
                holders[code].append(k)
    return kept


def evidence(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """For each word of toxic texts, how much its texts' labels surprise if it had nothing to do with them."""
    bad, good = (Counter(w for words in kind for w in words) for kind in (toxic, clean))
    share = (len(toxic) + 1) / (len(toxic) + len(clean) + 2)

    def surprise(n: int, g: int) -> float:
        rate = n / (n + g)
        return 0.0 if rate <= share else n * np.log(rate / share) + (g * np.log((1 - rate) / (1 - share)) if g else 0)

    return {word: surprise(n, good[word]) for word, n in bad.items()}


def fit_machine(insults: dict[str, float], harmless: list[str], landmarks: list[str]) -> np.ndarray:
    """One weight for each character triple, and the offset at the end."""
    columns = np.unique(np.concatenate([subsequences(word)[0] for word in landmarks]))
    basis = spelled(landmarks, columns)
    size, axes = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    kept = size > 1e-3 * size.max()
    project = axes[:, kept] / np.sqrt(size[kept])
    y = np.repeat([1.0, -1.0], [len(insults), len(harmless)])
    cost = np.concatenate([[*insults.values()], np.ones(len(harmless))])
    words = [*insults, *harmless]
    likeness = np.concatenate([spelled(words[k : k + 1000], columns) @ basis.T for k in range(0, len(words), 1000)])
    machine = fit_linear(likeness @ project, y, cost, ridge=RIDGE)
    weights = np.zeros((1 << 3 * BITS) + 1, np.float32)
    weights[columns] = basis.T @ (project @ machine[:-1])
    weights[-1] = machine[-1]
    return weights


def train(texts: list[str], labels: list[int]) -> dict[str, np.ndarray]:
    """Triple weights with the offset at the end, and the logistic curve.

    Most words are harmless and unlike any insult, so training starts from a few
    thousand and adds in each round those that the machine takes for insults.
    Without toxic texts to learn from, every text gets their share.
    """
    split = [text.lower().split() for text in texts]
    kept = without_copies(split)
    split, labels = [split[k] for k in kept], [labels[k] for k in kept]
    toxic, clean = ([words for words, label in zip(split, labels, strict=True) if label == kind] for kind in (1, 0))
    speaks = evidence([*map(set, toxic)], [*map(set, clean)])
    insults = {word: speaks[word] for words in toxic if (word := max(words, key=lambda w: (speaks[w], w), default=""))}
    if not insults:
        share = (len(toxic) + 0.5) / (len(split) + 1)
        return {"weights": np.zeros((1 << 3 * BITS) + 1, np.float32), "curve": np.array([0.0, 0.0, np.log(share / (1 - share))])}
    common = Counter(w for words in clean for w in {*words})
    others = sorted(common, key=lambda w: (-common[w], w)) or [""]
    harmless = [*others[:1000], *others[1000 :: max(1, len(others) // 2000)]]
    tried = harmless[:: max(1, len(harmless) // LANDMARKS)]
    for last in [False] * ROUNDS + [True]:
        strongest = sorted(insults, key=lambda w: (-insults[w], w))[: 4 * LANDMARKS]
        values = WordValues(fit_machine(insults, harmless, strongest + tried))
        if last:
            break
        values.learn([others, *toxic])
        hardest = sorted(others, key=lambda w: (-values.bounds[w], w))[:500]
        known = set(harmless)
        harmless += [w for w in hardest if w not in known]
        tried += [w for w in hardest[:LANDMARKS] if w not in known]
        insults |= {word: speaks[word] for words in toxic if (word := values.worst(words)[2])}
    values.learn(split)
    worst = np.array([values.worst(words)[:2] for words in split])
    signs = np.where(np.array(labels) == 1, 1.0, -1.0)
    return {"weights": values.weights, "curve": fit_linear(worst, signs, np.ones(len(signs)), ridge=1e-2, hinge=False)}


def toxicity_scores(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for each row.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) in the order of preference;
    at most ``SAMPLE`` rows of each kind are used.  Null texts count as empty
    and get the lowest score.  Repeated and null ids keep a row each.
    """
    sample = [x for kind, most in SAMPLE.items() for x in labelled.where(F.col("toxic") == kind).limit(most).select("text", "toxic").collect()]
    model = docs.sparkSession.sparkContext.broadcast(train([x.text or "" for x in sample], [x.toxic for x in sample]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, curve = WordValues(model.value["weights"]), model.value["curve"]
        for batch in batches:
            split = [(text or "").lower().split() for text in batch.column("text").to_pylist()]
            values.learn(split)
            worst = np.array([values.worst(words)[:2] for words in split]).reshape(-1, 2)
            scores = 1 / (1 + np.exp(-np.clip(worst @ curve[:-1] + curve[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double"
    return rows.mapInArrow(score, schema).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; a quarter of the ids is held out from training."""
    docs, labels = (read_text_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    usable = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    picked = [usable.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind, most in SAMPLE.items()]
    labelled = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    scores = toxicity_scores(docs, labelled)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
