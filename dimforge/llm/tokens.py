"""Count the tokens of texts by merging arrays of symbols in step.

A byte-pair vocabulary splits a text into pre-tokens and joins each one's symbols, the pair of lowest
rank first. Here all new pre-tokens of a slice of texts lie end to end in one numpy array. In each
step every pre-token joins its own lowest-ranked pair, wherever that occurs in it; those without a
pair left are done, and their symbols are the count. Each different pre-token is merged once and
then looked up.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of text whose pre-tokens are merged together, and of pre-tokens kept for look-up.
SLICE_CHARS, KEPT_CHARS = 1 << 20, 1 << 23
_NONE = np.iinfo(np.int64).max
_WHITE = regex.compile(r"\s")


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves, the others take the letters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary in ``definition`` (JSON) gives them.

    The vocabulary is one of lower-case, byte-level pairs with a mark for a word's end, whose split
    pattern names what is kept. Its special strings count as one token wherever a text has them.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        model, split = parts["model"], parts["pre_tokenizer"]["pretokenizers"][0]
        self.words = regex.compile(split["pattern"]["Regex"])
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        ids, end = model["vocab"], model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters])
        self.last = np.array([ids[c + end] for c in letters])
        pairs = np.array([(ids[a], ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        # A pair must not come before the pairs that make its symbols: then ranks only rise.
        made = np.full(max(ids.values()) + 1, -1)
        made[pairs[:, 2]] = np.arange(len(pairs))
        if (made[pairs[:, :2]] >= np.arange(len(pairs))[:, None]).any():
            raise ValueError("a pair is ranked before its own parts")
        self.size, self.joined = len(made), pairs[:, 2]
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.known: dict[str, int] = {}
        self.kept = 0
        self.assigned: set[str] = set()

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank[at], _NONE)

    def merged_sizes(self, words: list[bytes]) -> np.ndarray:
        """The number of symbols that each of at least one word ends with.

        Steps follow the different pairs that a word joins, so a single word's time grows with about the
        square of its length: a second for 100,000 letters without a pattern.
        """
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        out, own = np.zeros(len(words), np.int64), np.arange(len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, ends = self.inner[data], np.cumsum(sizes)
        symbols[ends - 1] = self.last[data[ends - 1]]
        rank = np.full(len(symbols), _NONE)
        rank[:-1] = self._ranks(symbols[:-1], symbols[1:])
        rank[ends - 1] = _NONE
        while True:
            lowest = np.minimum.reduceat(rank, ends - sizes)
            live = lowest < _NONE
            out[own[~live]] = sizes[~live]
            if not live.any():
                return out
            stay = np.repeat(live, sizes)
            symbols, rank, own, sizes = symbols[stay], rank[stay], own[live], sizes[live]
            hit = np.flatnonzero(rank == np.repeat(lowest[live], sizes))
            # In a run of one symbol pairs overlap: every second one is joined, from the left.
            number = np.arange(len(hit))
            begun = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, number, 0))
            hit = hit[(number - begun) % 2 == 0]
            symbols[hit] = self.joined[rank[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            sizes = sizes - np.bincount(np.searchsorted(np.cumsum(sizes), hit, "right"), minlength=len(sizes))
            ends, now = np.cumsum(sizes), hit - np.arange(len(hit))
            symbols, rank = np.append(symbols[stay], 0), rank[stay]
            changed = np.concatenate([now, now[now > 0] - 1])
            rank[changed] = self._ranks(symbols[changed], symbols[changed + 1])
            rank[ends - 1] = _NONE
            symbols = symbols[:-1]

    def _split(self, text: str) -> list[str]:
        if not text.isascii():
            fresh = set(text) - self.assigned
            if any(unicodedata.category(c) == "Cn" for c in fresh):
                # Letters newer than this Python's tables: the tokenizer has tables of its own.
                text = self.library.normalizer.normalize_str(text)
                return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
            self.assigned |= fresh
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final sigma
        return self.words.findall(text.lower())

    def _pieces(self, text: str) -> Iterator[str]:
        """The text between special strings, cut before white space where it is long."""
        low = 0
        for found in self.special.finditer(text):
            yield from _cut(text[low : found.start()])
            low = found.end()
        yield from _cut(text[low:])

    def counts(self, texts: Iterator[str | None]) -> np.ndarray:
        """The number of tokens of each text; null has none."""
        totals: list[int] = []
        waiting: list[tuple[int, list[str]]] = []
        size = 0

        def settle() -> None:
            new = list(set().union(*(words for _, words in waiting)) - self.known.keys())
            if new:
                self.known |= zip(new, self.merged_sizes([w.encode() for w in new]).tolist())
                self.kept += sum(map(len, new))
            for row, words in waiting:
                totals[row] += sum(map(self.known.__getitem__, words))
            waiting.clear()
            if self.kept > KEPT_CHARS:
                self.known, self.kept = {}, 0

        for row, text in enumerate(texts):
            totals.append(len(self.special.findall(text)) if text else 0)
            for piece in self._pieces(text or ""):
                waiting.append((row, self._split(piece)))
                size += len(piece)
                if size >= SLICE_CHARS:
                    settle()
                    size = 0
        settle()
        return np.array(totals, np.int64)


def _cut(text: str) -> Iterator[str]:
    low = 0
    while len(text) - low > SLICE_CHARS and (white := _WHITE.search(text, low + SLICE_CHARS)):
        yield text[low : white.start()]
        low = white.start()
    if low < len(text):
        yield text[low:]


@functools.lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)  # kept between the tasks of a Python worker


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of each document: doc_id, n_bytes, n_tokens, over_limit.

    ``vocabulary`` is the path of a tokenizer's JSON file, which the driver reads. ``over_limit`` says
    whether there are more than ``limit`` tokens. Every row has one result, repeated rows and null ids
    too; null texts count as empty. Whole texts are counted, in slices, so that memory follows the
    slice; only a text without any white space is one slice. Other columns are not read.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            found = counter.counts(t.as_py() for t in batch.column(2))
            yield pa.record_batch([batch.column(0), batch.column(1), found], ["doc_id", "n_bytes", "n_tokens"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(each, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
