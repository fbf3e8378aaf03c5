"""Find benchmark items inside training documents with a BM25 index and block-max WAND.

The test items are the indexed side and every passage of the corpus is a query. BM25 impacts are
divided by the score that an item gets when it is itself the query, so 1 means that a passage has all
the item's words. Items lie in small blocks, and a posting list also has its largest impact in each
block. As in WAND, a block is opened only if these can add up to the threshold. Very common words,
which together give no item more than half the threshold, count in that test with the most they give.
All passages of a slice take each step together. Every item above the threshold is then verified: word
runs of its question and of its answer must stand in the passage.
"""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.store import written
from dimforge.llm.words import SLICE_BYTES, pieces

#: Items in a block.
_BLOCK = 8
#: Bytes that part words here: ASCII other than letters and digits. Other bytes belong to letters.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _hashed(column: pa.Array, longest: int = 1, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, words to begin passages in, first words and word hashes, for slices of a column.

    Passages have up to twice ``longest`` words and begin at its multiples.
    """
    for rows, fresh, words in pieces(column, 2 * longest, longest, _APART, size):
        words.data = _LOWER[words.data]
        yield rows, fresh, words.first, words.hashes()


def _item_words(texts: list[str]) -> list[list[list[int]]]:
    """The word hashes of each item's question and answer."""
    parts = [p for text in texts for p in question_and_answer(text)]
    whole = max([SLICE_BYTES, *(4 * len(p) for p in parts)])
    hashes = [h[a:z].tolist() for _, _, first, h in _hashed(pa.array(parts, pa.string()), size=whole) for a, z in zip(first, first[1:])]
    return [hashes[i : i + 2] for i in range(0, len(hashes), 2)]


@dataclass(frozen=True)
class ItemStatistics:
    """What scores need to know of all items: how many there are, and their mean and largest length."""

    items: int
    mean: float
    longest: int


def item_statistics(items: DataFrame) -> tuple[ItemStatistics, DataFrame]:
    """Statistics of ``items`` (text), and in how many of them each word is: word (long), held."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items = [question + answer for question, answer in _item_words(batch.column(0).to_pylist())]
            counts = Counter(w for item in items for w in set(item))
            whole = np.repeat([False, True], [len(counts), len(items)])  # the last rows are the items' lengths
            words = np.array([*counts, *([0] * len(items))], np.uint64).view(np.int64)
            yield pa.record_batch([words, whole, [*counts.values(), *map(len, items)]], ["word", "whole", "n"])

    found = written(items.select("text").mapInArrow(each, "word long, whole boolean, n long"), "item-words")
    facts = found.filter("whole").agg(F.count("n").alias("items"), F.sum("n").alias("words"), F.max("n").alias("longest")).first()
    held = found.filter("not whole").groupBy("word").agg(F.sum("n").alias("held"))
    return ItemStatistics(facts["items"], (facts["words"] or 0) / max(1, facts["items"]) or 1, facts["longest"] or 0), held


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of each one's values."""
    found, at = np.unique(keys, return_inverse=True)
    return found, np.bincount(at, values, len(found))


def question_and_answer(text: str) -> tuple[str, str]:
    """Split at the last question mark that has text on both sides, else after half of the words."""
    at = text.rstrip().rfind("?", 0, len(text.rstrip()) - 1)
    if at > 0 and any(c.isalnum() for c in text[:at]) and any(c.isalnum() for c in text[at:]):
        return text[: at + 1], text[at + 1 :]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


class ItemIndex:
    """Impact-ordered index of some test items: terms, posting lists and word runs to verify.

    ``held`` says in how many of all items each word is. An item's scores depend on it and on the
    statistics of all items, not on which items share the index.
    """

    def __init__(
        self, items: list[tuple[int | None, str]], statistics: ItemStatistics, held: dict[int, int],
        least: float = 0.5, run: int = 5, k1: float = 1.2, b: float = 0.75,
    ):
        self.ids, self.least, self.run, self.longest = pa.array([i for i, _ in items], pa.int64()), least, run, statistics.longest
        hashes = _item_words([text for _, text in items])
        postings: dict[int, list[tuple[int, float]]] = defaultdict(list)
        for i, (question, answer) in enumerate(hashes):
            length = len(question) + len(answer)
            impact = {
                w: math.log(1 + (statistics.items - held[w] + 0.5) / (held[w] + 0.5))
                * n * (k1 + 1) / (n + k1 * (1 - b + b * length / statistics.mean))
                for w, n in Counter(question + answer).items()
            }
            for w, x in impact.items():
                postings[w].append((i, x / math.fsum(impact.values())))
        self.terms = np.array(sorted(postings), np.uint64)
        lists = [postings[int(t)] for t in self.terms]
        self.items = _Lists([[i for i, _ in p] for p in lists], [[x for _, x in p] for p in lists])
        highest = [dict(sorted((i // _BLOCK, x) for i, x in sorted(p, key=lambda e: e[1]))) for p in lists]
        self.blocks = _Lists([list(h) for h in highest], [list(h.values()) for h in highest])
        self.runs = [[self._runs(part) for part in item] for item in hashes]
        # The commonest words that together give no item more than half of ``least``.
        sums, self.given, self.rare = np.zeros(len(items)), 0.0, np.ones(len(self.terms), bool)
        for t in sorted(range(len(lists)), key=lambda t: -len(lists[t])):
            for i, x in lists[t]:
                sums[i] += x
            if sums.max() > least / 2:
                break
            self.given, self.rare[t] = sums.max(), False
        # Most words are in no item: a small table of hash bits rules them out without a search.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.terms[self.rare] >> np.uint64(44)).astype(np.int64)] = True

    def _runs(self, words: list[int]) -> set[tuple[int, ...]]:
        n = min(self.run, len(words))
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()

    def _terms(self, hashes: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's different terms, as two columns: passage and term."""
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        good = self.terms[term] == hashes
        return np.divmod(np.unique(passage[good] * len(self.terms) + term[good]), len(self.terms))

    def search(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) for all scores of ``least`` or more; passages are runs of words.

        Passages begin and end in order, and each overlaps the next one at most.
        """
        hit = np.flatnonzero(self.seen[(hashes >> np.uint64(44)).astype(np.int64)])
        last = np.searchsorted(begin, hit, "right") - 1
        before = np.maximum(last - 1, 0)
        both = (before < last) & (hit < end[before])
        passage, term = self._terms(np.concatenate([hashes[hit], hashes[hit[both]]]), np.concatenate([last, before[both]]))
        rare = self.rare[term]
        count = (len(self.ids) + _BLOCK - 1) // _BLOCK
        row, block, most = self.blocks.of(passage[rare], term[rare])
        opened, most = _sums(row * count + block, most)
        opened = opened[most + self.given >= self.least]
        rows = np.unique(opened // count)
        size = end[rows] - begin[rows]
        for some in np.split(rows, np.flatnonzero(np.diff(np.cumsum(size) >> 16)) + 1):
            size = end[some] - begin[some]
            word = np.arange(size.sum()) + np.repeat(begin[some] - np.cumsum(size) + size, size)
            row, item, impact = self.items.of(*self._terms(hashes[word], np.repeat(some, size)))
            live = np.isin(row * count + item // _BLOCK, opened)
            found, scores = _sums((row * len(self.ids) + item)[live], impact[live])
            for at in np.flatnonzero(scores >= self.least):
                yield *divmod(int(found[at]), len(self.ids)), float(scores[at])

    def matches(self, column: pa.Array, overlap: float) -> dict[tuple[int, int], tuple[float, float, float]]:
        """(text, item) -> (score, question overlap, answer overlap) for every verified item."""
        out: dict[tuple[int, int], tuple[float, float, float]] = {}
        if not len(self.terms):
            return out
        for rows, fresh, first, hashes in _hashed(column, self.longest):
            # Passages are twice as long as the longest item and begin once in its length, so that
            # every occurrence of an item lies whole in one of them.
            count = (fresh + self.longest - 1) // self.longest
            text = np.repeat(np.arange(len(count)), count)
            begin = first[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * self.longest
            end = np.minimum(begin + 2 * self.longest, first[text + 1])
            if not len(begin):
                continue
            for passage, item, score in self.search(hashes, begin, end):
                words, shares = hashes[begin[passage] : end[passage]].tolist(), []
                for wanted in self.runs[item]:
                    n = len(next(iter(wanted), ()))
                    held = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
                    shares.append(len(wanted & held) / len(wanted) if wanted else 1.0)
                if min(shares) >= overlap:
                    where = (int(rows[text[passage]]), item)
                    out[where] = max(out.get(where, (0.0, 0.0, 0.0)), (score, *shares))
        return out


class _Lists:
    """Lists of (number, value), one for each term, end to end."""

    def __init__(self, numbers: list[list[int]], values: list[list[float]]):
        self.sizes = np.array([len(n) for n in numbers], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.numbers = np.array([x for n in numbers for x in n], np.int64)
        self.values = np.array([x for v in values for x in v], float)

    def of(self, owner: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All entries of the terms' lists, each with its term's owner."""
        size = self.sizes[term]
        at = np.arange(size.sum()) + np.repeat(self.starts[term] - np.cumsum(size) + size, size)
        return np.repeat(owner, size), self.numbers[at], self.values[at]


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, least: float = 0.5, overlap: float = 0.3, run: int = 5, index_bytes: int = 8 << 20
) -> DataFrame:
    """Items found in documents: doc_id, item_id, score, question_overlap, answer_overlap.

    ``least`` is the share of an item's own BM25 score that a passage must reach; ``overlap`` the
    share of ``run``-word runs of both question and answer that it must hold (a changed word breaks
    ``run`` of them). Case and punctuation do not count. Items of equal text are one, under the smallest
    item_id, which is null only if none has one; items without letters or digits and null texts never
    match. ``doc_id`` may have any type. Each row of ``docs`` is searched by itself, repeated rows and null ids too, and long texts in
    pieces. A benchmark of more than ``index_bytes`` is indexed in parts of about that size, one after
    the other, so that what the driver and tasks hold is bounded; each part reads the corpus once. Word
    statistics cover all items, so results do not depend on the parts.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter(F.col("text").rlike(r"[\p{L}\p{N}]"))
    items = written(items.groupBy("text").agg(F.min("item_id").alias("item_id")), "items")
    parts = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / index_bytes))
    statistics, held = item_statistics(items)
    held = written(held, "item-word-counts") if parts > 1 else held
    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, score double, question_overlap double, answer_overlap double"

    def search(part: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        chosen = sorted(((r.item_id, r.text) for r in rows), key=lambda r: r[1])
        wanted = {w for question, answer in _item_words([t for _, t in chosen]) for w in question + answer}
        known = held
        if parts > 1:
            signed = np.array(sorted(wanted), np.uint64).view(np.int64).tolist()
            known = held.join(F.broadcast(docs.sparkSession.createDataFrame([(w,) for w in signed], "word long")), "word")  # a part's words
        counts = {r.word % (1 << 64): r.held for r in known.collect()}
        index = ItemIndex(chosen, statistics, counts, least, run)

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = sorted(index.matches(batch.column(1), overlap).items())
                own = batch.column(0).take(pa.array([t for (t, _), _ in found], pa.int64()))
                values = np.array([v for _, v in found], float).reshape(-1, 3)
                ids = index.ids.take(pa.array([i for (_, i), _ in found], pa.int64()))
                yield pa.record_batch([own, ids, *values.T], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return texts.mapInArrow(each, schema)

    if parts == 1:
        return search(0)
    return functools.reduce(DataFrame.unionByName, (written(search(part), "benchmark-items") for part in range(parts)))
