"""Token counts of whole texts from a tokenizer compiled to a transducer.

Byte-pair merging is local: a row of tokens is the encoding of its text exactly
when each adjacent pair is the encoding of its own text.  The last token of
every prefix of a word therefore follows from a few earlier ones, and merging
becomes a deterministic transducer that reads a word symbol by symbol.  Each
transition carries the number of tokens it adds.  States and transitions are
compiled when a word first needs them and stay in the worker for later tasks.

A text is cut into chunks that are counted apart.  A chunk's effect does not
depend on the state before it once the first blank is read, so its state map is
kept as the text before the first blank, a count, and the text after the last
blank.  Maps compose by joining those ends in order; the joined text goes
through the same transducer and its count is added.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.common import read_text_table, text_rows

END = "</w>"
#: Words remembered by a worker; beyond that it forgets them all and starts again.
REMEMBERED = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Transducer:
    """Counts the tokens of one word.  A state is what earlier symbols still decide.

    It holds the symbols since the first place where a token may still begin,
    and for each of those places the last token before it and the number of
    tokens up to it, counted from the state's own end.
    """

    def __init__(self, merges: list[tuple[str, str]]) -> None:
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.tokens = {a + b for a, b in merges}
        symbols = byte_symbols()
        self.tokens.update(symbols, (s + END for s in symbols))
        self.begins = {t[:k] for t in (x.removesuffix(END) for x in self.tokens) for k in range(len(t) + 1)}
        self.start = ("", (None,), (0,))
        self.ids = {self.start: 0}
        self.states = [self.start]
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.last_steps: list[dict[str, int]] = [{}]
        self.fits: dict[tuple[str | None, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Plain byte-pair merging, used only to compile transitions."""
        parts = [*text.removesuffix(END)]
        if text.endswith(END):
            parts[-1] += END
        while len(parts) > 1:
            best = min(zip(parts, parts[1:], strict=False), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            joined, k = [], 0
            while k < len(parts):
                whole = k + 1 < len(parts) and (parts[k], parts[k + 1]) == best
                joined.append(parts[k] + parts[k + 1] if whole else parts[k])
                k += 1 + whole
            parts = joined
        return parts

    def follows(self, before: str | None, token: str) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            row = [token] if before is None else [before, token]
            known = self.fits[before, token] = self.merged("".join(row)) == row
        return known

    def next_token(self, state: tuple, symbol: str) -> tuple[str, int]:
        """The token that ends with ``symbol`` and the number of tokens with it."""
        text, before, counts = state
        for k in range(len(text) + 1):
            token = text[k:] + symbol
            if token in self.tokens and self.follows(before[k], token):
                return token, counts[k] + 1
        raise ValueError(f"no token ends with {symbol!r}")

    def compile_step(self, at: int, symbol: str) -> tuple[int, int]:
        text, before, counts = self.states[at]
        token, count = self.next_token(self.states[at], symbol)
        text, before, counts = text + symbol, (*before, token), (*counts, count)
        k = next(k for k in range(len(text) + 1) if text[k:] in self.begins)
        state = (text[k:], before[k:], tuple(c - count for c in counts[k:]))
        to = self.ids.setdefault(state, len(self.states))
        if to == len(self.states):
            self.states.append(state)
            self.steps.append({})
            self.last_steps.append({})
        self.steps[at][symbol] = to, count
        return to, count

    def count(self, word: str) -> int:
        at = total = 0
        steps = self.steps
        for symbol in word[:-1]:
            step = steps[at].get(symbol) or self.compile_step(at, symbol)
            at = step[0]
            total += step[1]
        last = self.last_steps[at].get(word[-1])
        if last is None:
            last = self.last_steps[at][word[-1]] = self.next_token(self.states[at], word[-1] + END)[1]
        return total + last


class Counter(dict):
    """Token counts of texts; as a dict, of the blank-separated words met so far."""

    def __init__(self, merges: list[tuple[str, str]], pattern: str, special: list[str]) -> None:
        self.transducer = Transducer(merges)
        self.pieces = regex.compile(pattern).findall
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.symbols = byte_symbols()

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.transducer.states) >= REMEMBERED:
            self.transducer = Transducer([*self.transducer.rank])
        symbols, count = self.symbols, self.transducer.count
        n = self[word] = sum([count("".join([symbols[b] for b in piece.encode()])) for piece in self.pieces(word)])
        return n

    def count(self, text: str) -> int:
        if "<" in text and (found := self.special.findall(text)):
            return len(found) + sum(map(self.count, self.special.split(text)))
        if not text.isascii():
            # A capital sigma becomes the same small letter at any place in a word.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # No piece holds a blank.  Python also splits at four control characters that are no blanks here.
        words = regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return sum(map(self.__getitem__, words))


def tokenizer_parts(path: str) -> dict:
    """Merges, split pattern and special strings of a word-end byte-pair tokenizer file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["model"]["end_of_word_suffix"] != END:
        raise ValueError("only byte-pair tokenizers that mark word ends are supported")
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return {
        "merges": [tuple(m) for m in spec["model"]["merges"]],
        "pattern": split["pattern"]["Regex"],
        "special": [t["content"] for t in spec["added_tokens"]],
    }


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 2048,
    chunk_chars: int = 65_536,
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row.

    ``tokenizer`` is the path of a tokenizer file on the driver; its content
    goes to the workers.  A null text counts as empty: 0 bytes and 0 tokens.
    Repeated and null ids keep a row each.
    """
    compiled = docs.sparkSession.sparkContext.broadcast(tokenizer_parts(tokenizer))

    def counter() -> Counter:
        held = compiled.value
        if "counter" not in held:
            held["counter"] = Counter(held["merges"], held["pattern"], held["special"])
        return held["counter"]

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter().count
        for batch in batches:
            counts, ends = [], []
            for text, first, last in zip(*(batch.column(k).to_pylist() for k in ("chunk", "first", "last")), strict=True):
                begin, end = 0, len(text)
                if not (first and last):
                    blanks = [m.start() for m in (regex.search(r"\s", text), regex.search(r"(?r)\s", text)) if m]
                    begin = 0 if first else blanks[0] if blanks else end
                    end = end if last else blanks[1] if blanks else begin
                counts.append(count(text[begin:end]))
                ends.append(text[:begin] + " " * (begin < end) + text[end:])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("at"), pa.array(counts, pa.int64()), pa.array(ends, pa.string())], ["row", "at", "n", "ends"])

    def count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter().count
        for batch in batches:
            n = [n + (count(ends) if ends else 0) for n, ends in zip(batch.column("n").to_pylist(), batch.column("ends").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = text_rows(docs, doc_id=id_col, text=text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    text = F.coalesce("text", F.lit(""))
    chunks = F.when(F.length(text) == 0, F.array(F.lit(""))).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0)))
    cut = rows.select("row", "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), chunks.alias("chunks"))
    cut = cut.select("row", "doc_id", "n_bytes", F.size("chunks").alias("parts"), F.posexplode("chunks").alias("at", "chunk"))
    counted = cut.select(
        F.struct("row", "doc_id", "n_bytes").alias("row"), "at", "chunk", F.expr("at = 0").alias("first"), F.expr("at = parts - 1").alias("last")
    ).mapInArrow(count_chunks, f"row struct<row: long, doc_id: {id_type}, n_bytes: long>, at int, n long, ends string")
    ends = F.transform(F.array_sort(F.collect_list(F.struct("at", "ends"))), lambda x: x["ends"])
    whole = counted.groupBy("row").agg(F.sum("n").alias("n"), F.array_join(ends, "").alias("ends"))
    return (
        whole.select("row.doc_id", "row.n_bytes", "n", "ends")
        .mapInArrow(count_ends, f"doc_id {id_type}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts every document with the word-end vocabulary in ``TOKENIZER_DIR``."""
    return token_counts(read_text_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
