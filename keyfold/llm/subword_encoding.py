"""Token ids of whole texts, and the texts of token ids, with a compiled lexicon of frequent words.

The words of all texts are counted first.  The most frequent ones and their token
ids are compiled into a minimal acyclic transducer: words share the states of
their beginnings and of their endings, and each transition adds to a number that
points to the word's ids.  The transducer is one file in the shared folder, which
Spark brings to every executor once and which the workers there map into memory.
A word that it does not hold is split and merged by the tokenizer's rules, so
the lexicon changes the speed and never the result.
"""

from __future__ import annotations

import json
import mmap
import os
import struct
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyfold.llm.common import read_text_table
from keyfold.llm.token_counts import byte_symbols
from keyfold.session import fresh_dir, materialize

#: Words in the lexicon, and bytes of the longest one.
LEXICON_WORDS, LONGEST_WORD = 100_000, 64
#: Distinct words counted before a task passes their counts on.
COUNTED_AT_ONCE = 200_000
#: Bytes of words and ids that a worker remembers before it starts again.
REMEMBERED_BYTES = 80 << 20
#: Words of printable characters before this one have one normal form, and no rule joins their characters.
FIRST_SPECIAL_CASE = "\u0250"


class WordTokenizer:
    """A tokenizer's rules for one blank-separated word, and its special strings."""

    def __init__(self, spec: str) -> None:
        fields = json.loads(spec)
        added = fields["added_tokens"]
        if fields["decoder"] or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("only tokenizers without a decoder and with plain special strings are supported")
        self.tokenizer = Tokenizer.from_str(spec)
        split = next(p for p in fields["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        self.special = {t["content"]: ids_of([t["id"]]) for t in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})").split

    def merge(self, word: str) -> bytes:
        """The ids of a word, by the normalising, splitting and merging rules."""
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(word))
        return ids_of([t.id for piece, _ in pieces for t in self.tokenizer.model.tokenize(piece)])

    def merge_piece(self, piece: str) -> bytes:
        """The ids of small letters, a digit or signs, which no rule splits."""
        if not piece.isascii():
            piece = "".join([self.symbols[b] for b in piece.encode()])
        return ids_of([t.id for t in self.tokenizer.model.tokenize(piece)])


def ids_of(numbers: list[int]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def blank_separated(text: str) -> list[str]:
    """Words between blanks.  Python also splits at four control characters that are no blanks for tokenizers."""
    return regex.split(r"\s+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """The transducer from each word to its ids, as one block of 32-bit numbers and the transitions' letters."""
    words = sorted(entries)
    known: dict[tuple, int] = {}
    size: list[int] = []

    def state(low: int, high: int, depth: int) -> int:
        """The state for what follows the first ``depth`` letters, which words ``low`` to ``high`` share."""
        final = low < high and len(words[low]) == depth
        low += final
        steps = []
        while low < high:
            letter, end = words[low][depth], low + 1
            while end < high and words[end][depth] == letter:
                end += 1
            steps.append((letter, state(low, end, depth + 1)))
            low = end
        key = (final, *steps)
        if key not in known:
            known[key] = len(size)
            size.append(final + sum(size[to] for _, to in steps))
        return known[key]

    start = state(0, len(words), 0)
    first, finals, letters, targets, skipped = [0], [], bytearray(), [], []
    for final, *steps in known:
        before = int(final)
        for letter, to in steps:
            letters.append(letter)
            targets.append(to)
            skipped.append(before)
            before += size[to]
        finals.append(int(final))
        first.append(len(targets))
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    blocks = [first, finals, targets, skipped, ends]
    head = [start, *map(len, blocks)]
    ids = b"".join(entries[w] for w in words)
    return b"".join(np.array(block, "<u4").tobytes() for block in (head, *blocks)) + ids + bytes(letters)


class Lexicon:
    """A compiled lexicon, read from its file in place."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as f:
            self.held = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        self.start, *lengths = np.frombuffer(self.held, "<u4", 6).tolist()
        at, blocks = 24, []
        for length in lengths:
            blocks.append(memoryview(self.held)[at : at + 4 * length].cast("I"))
            at += 4 * length
        self.first, self.finals, self.targets, self.skipped, self.ends = blocks
        self.ids_at, self.letters = at, self.held[at + self.ends[-1] :]

    def get(self, word: bytes) -> bytes | None:
        state, number = self.start, 0
        find, first = self.letters.find, self.first
        for letter in word:
            at = find(letter, first[state], first[state + 1])
            if at < 0:
                return None
            number += self.skipped[at]
            state = self.targets[at]
        if not self.finals[state]:
            return None
        return self.held[self.ids_at + self.ends[number] : self.ids_at + self.ends[number + 1]]


class Encoder(dict):
    """Ids of texts; as a dict, of the words met so far."""

    def __init__(self, spec: str, lexicon: str) -> None:
        self.rules, self.lexicon, self.bytes = WordTokenizer(spec), Lexicon(lexicon), 0

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word.encode())
        if ids is None:
            ids = self.merge(word)
        self.bytes += len(ids) + 4 * len(word) + 200
        if self.bytes > REMEMBERED_BYTES:
            self.clear()
            self.bytes = 0
        else:
            self[word] = ids
        return ids

    def merge(self, word: str) -> bytes:
        if not (word.isprintable() and max(word) < FIRST_SPECIAL_CASE):
            return self.rules.merge(word)
        pieces = self.rules.pieces(word.lower())
        return self.rules.merge_piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        if "<" in text and len(parts := self.rules.split_special(text)) > 1:
            return b"".join(self.rules.special[part] if k % 2 else self.encode(part) for k, part in enumerate(parts))
        return b"".join(map(self.__getitem__, blank_separated(text)))


def frequent_words(docs: DataFrame, text_col: str, n_words: int) -> list[str]:
    """Up to ``n_words`` words of all texts: all that are more frequent than a limit, which follows from the counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def rows() -> pa.RecordBatch:
            short = [(w, n) for w, n in counts.items() if len(w) <= LONGEST_WORD]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in short], t) for k, t in enumerate((pa.string(), pa.int64()))], ["word", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(blank_separated(text or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield rows()
                    counts.clear()
        yield rows()

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    repeated = materialize(counted.where((F.col("n") > 1) & (F.octet_length("word") <= LONGEST_WORD)).withColumn("level", F.floor(8 * F.log2("n"))), "words")
    level, held = None, 0
    for row in repeated.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > n_words:
            break
        level = row.level
    return [] if level is None else [row.word for row in repeated.where(F.col("level") >= level).select("word").collect()]


def shared_file(spark: SparkSession, content: bytes) -> str:
    """Writes a file to the shared folder, has Spark bring it to each executor and returns its name there."""
    name = f"lexicon-{uuid.uuid4().hex}"
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(f"{fresh_dir(spark, 'lexicon')}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(content)
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id, n_tokens, ids`` for each row; ``ids`` holds little-endian unsigned 32-bit numbers.

    ``tokenizer`` is the path of a tokenizer file on the driver; its content goes
    to the workers.  No begin or end tokens are added; special strings inside a
    text become their own ids.  Null and empty texts have no tokens.  Repeated
    and null ids keep a row each.
    """
    with open(tokenizer, encoding="utf-8") as f:
        spec = f.read()
    merge = WordTokenizer(spec).merge
    entries = {word.encode(): merge(word) for word in frequent_words(docs, text_col, lexicon_words)}
    spark = docs.sparkSession
    name, held = shared_file(spark, compile_lexicon(entries)), spark.sparkContext.broadcast({"spec": spec})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in held.value:
            held.value["encoder"] = Encoder(held.value["spec"], SparkFiles.get(name))
        encoder = held.value["encoder"]
        for batch in batches:
            ids = [encoder.encode(text or "") for text in batch.column("text").to_pylist()]
            sizes = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Adds ``text``: the tokens of ``ids`` joined by blanks, as the tokenizer's library decodes them, special ones included."""
    with open(tokenizer, encoding="utf-8") as f:
        spec = json.load(f)
    vocabulary = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = encoded.sparkSession.sparkContext.broadcast({i: token for token, i in vocabulary.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__
        for batch in batches:
            texts = [" ".join(map(token, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(decode, encoded.drop("text").schema.add("text", "string"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document with the word-end vocabulary in ``TOKENIZER_DIR`` and gives digests of both."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    decoded = decode_ids(encode_texts(read_text_table(spark, folder, "documents"), tokenizer), tokenizer)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
