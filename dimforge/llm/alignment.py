"""Align the tokens of two vocabularies by divide and conquer at the byte positions they share.

Both token rows cover the same bytes. An interval of them is cut at a position where a token ends in
both, the one nearest its middle, found by bisection; both halves are treated alike, and an interval
without such a position is a group. All intervals of some texts take each step together, in numpy.
A token of one vocabulary is linked to every token of the other that it shares bytes with.

How many documents hold a pair of ids linked is counted over the corpus. Texts are encoded once, in
bundles that keep each document's pairs as numbers into the bundle's own list of pairs. Only these
lists are shuffled to be counted, and the counts come back to the bundles.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm.store import written
from dimforge.llm.tokens import byte_letters

#: Characters that are encoded together, and characters of a bundle.
SLICE_CHARS, BUNDLE_CHARS = 1 << 20, 1 << 23
_NONE = np.iinfo(np.int64).max
#: How byte-level vocabularies of this kind split texts before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that both vocabularies begin a token with, whatever stands around it.
_BORDER = regex.compile(r"(?<=[^\s▁]) (?=[^\s▁])")
_WHITE = regex.compile(r"\s{10000}")


class ByteVocabulary:
    """A byte-level vocabulary from its JSON definition; special strings are plain text."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        model = json.loads(definition)["model"]
        value = {c: b for b, c in enumerate(byte_letters())}
        ranks = {bytes(value[c] for c in token): i for token, i in model["vocab"].items()}
        if any(model["vocab"][a + b] != 256 + i for i, (a, b) in enumerate(model["merges"])):
            raise ValueError("ids do not follow the order of merges")
        self.encoder = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(t) for t in ranks]

    def encode(self, text: str) -> list[int]:
        if len(text) > 10_000 and _WHITE.search(text):  # more than the fast encoder's pattern can take
            return self.library.encode(text, add_special_tokens=False).ids
        return self.encoder.encode_ordinary(text)


class PieceVocabulary:
    """A SentencePiece vocabulary from its model file's bytes."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)
        #: Whether every piece has its space first, so that texts can be encoded in parts.
        self.parts = not any("▁" in p.lstrip("▁") for p in pieces)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.encoder.encode(texts, num_threads=1)

    def holds(self, ids: list[int], text: str) -> bool:
        """Whether the tokens' bytes are a space and the text."""
        return b"".join(map(self.bytes.__getitem__, ids)) == b" " + text.encode()


def _ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... of each entry, ``size`` numbers each, end to end."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def shared_groups(a: np.ndarray, b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token of each group, in both token rows, in order.

    ``a`` and ``b`` are increasing end positions of tokens; ``texts_a`` and ``texts_b`` the numbers of
    each text's first token, and one more entry at the end. A text's last tokens end together.
    """
    starts_a, starts_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    some = texts_a[1:] > texts_a[:-1]
    open_ = np.stack([texts_a[:-1], texts_a[1:], texts_b[:-1], texts_b[1:], np.zeros(len(some), np.int64)])[:, some]
    while open_.shape[1]:
        low_a, high_a, low_b, high_b, reach = open_
        whole = (high_a - low_a == 1) | (high_b - low_b == 1)
        starts_a[low_a[whole]] = starts_b[low_b[whole]] = True
        low_a, high_a, low_b, high_b, reach = open_ = open_[:, ~whole]
        middle = (low_a + high_a - 2) >> 1
        left, right = np.maximum(low_a, middle - reach), np.minimum(high_a - 2, middle + reach)
        size = right - left + 1
        if not len(size):
            break
        at = _ragged(left, size)
        away = at - np.repeat(middle, size)
        away = np.where(b[np.searchsorted(b, a[at])] == a[at], 2 * np.abs(away) + (away > 0), _NONE)
        away = np.minimum.reduceat(away, np.cumsum(size) - size)
        found = away < _NONE
        leaf = ~found & (left == low_a) & (right == high_a - 2)
        starts_a[low_a[leaf]] = starts_b[low_b[leaf]] = True
        wider = open_[:, ~found & ~leaf]
        wider[4] = 4 * wider[4] + 1
        low_a, high_a, low_b, high_b, reach = open_[:, found]
        away, middle = away[found], middle[found]
        cut_a = middle + np.where(away & 1, away >> 1, -(away >> 1)) + 1
        cut_b = np.searchsorted(b, a[cut_a - 1]) + 1
        near = np.zeros_like(reach)
        halves = np.stack([[low_a, cut_a, low_b, cut_b, near], [cut_a, high_a, cut_b, high_b, near]], axis=2)
        open_ = np.hstack([halves.reshape(5, -1), wider])  # in order, so that bisection meets near memory
    return np.flatnonzero(starts_a), np.flatnonzero(starts_b)


class Aligner:
    """Encodes texts by two vocabularies and aligns the tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.a, self.b = ByteVocabulary(byte_level), PieceVocabulary(pieces)
        self.width = len(self.b.sizes)
        self.kinds = len(self.a.sizes) * self.width
        ids = [*range(len(self.a.sizes)), *range(self.width)]
        ends = [b"|"] * len(self.a.sizes) + [b";"] * self.width
        #: Each id as text with what follows it within a group, then with what ends its side of the group.
        self.written = [b"%d," % i for i in ids] + [b"%d%b" % (i, e) for i, e in zip(ids, ends)]

    def parts(self, text: str) -> list[str]:
        """The text in parts that both vocabularies encode alike alone; none if it has no tokens.

        Each part begins after a space that its tokens begin with.
        """
        parts, low = [], 0
        while self.b.parts and len(text) - low > SLICE_CHARS and (space := _BORDER.search(text, low + SLICE_CHARS)):
            parts.append(text[low : space.start()])
            low = space.end()
        parts.append(text[low:])
        # One part that differs leaves the whole text without tokens, so long texts are tried first.
        if not text or len(parts) > 1 and not all(self.b.holds(self.b.encode([p])[0], p) for p in parts):
            return []
        return parts

    def align(self, texts: list[str]) -> Iterator[tuple[int, tuple[int, ...], bytes, np.ndarray]]:
        """Number of each text with tokens, its four counts, its groups and its links.

        Counts are tokens of both kinds, groups and links. A link is ``width`` times one id plus the other.
        """
        ids = [(i, x) for i, (x, t) in enumerate(zip(self.b.encode(texts), texts)) if self.b.holds(x, t)]
        if not ids:
            return
        ids_a = [self.a.encode(" " + texts[i]) for i, _ in ids]
        texts_a, texts_b = (np.cumsum([0, *map(len, x)]) for x in (ids_a, [x for _, x in ids]))
        tokens_a, tokens_b = np.concatenate([np.array(x, np.int64) for x in ids_a]), np.concatenate([np.array(x, np.int64) for _, x in ids])
        a, b = np.cumsum(self.a.sizes[tokens_a]), np.cumsum(self.b.sizes[tokens_b])
        first_a, first_b = shared_groups(a, b, texts_a, texts_b)
        size_a, size_b = np.diff(first_a, append=len(a)), np.diff(first_b, append=len(b))

        # A token's links begin where the last one's end, or with the group.
        last = np.searchsorted(b, a)
        begin = np.concatenate([[0], last[:-1]])
        begin[first_a] = first_b
        links = last - begin + 1
        pairs = np.repeat(tokens_a, links) * self.width + tokens_b[_ragged(begin, links)]
        upto = np.concatenate([[0], np.cumsum(links)])

        # Ids in the order of the groups, each group's side of ``a`` first.
        order = np.zeros(len(a) + len(b), np.int64)
        tokens_a[first_a + size_a - 1] += len(self.written) >> 1
        tokens_b += len(self.a.sizes)
        tokens_b[first_b + size_b - 1] += len(self.written) >> 1
        order[_ragged(first_a + first_b, size_a)] = tokens_a
        order[_ragged(first_a + size_a + first_b, size_b)] = tokens_b
        groups = np.searchsorted(first_a, texts_a)
        for n, (i, _) in enumerate(ids):
            (a0, a1), (b0, b1), (g0, g1) = (x[n : n + 2].tolist() for x in (texts_a, texts_b, groups))
            text = b"".join(map(self.written.__getitem__, order[a0 + b0 : a1 + b1].tolist()))
            yield i, (a1 - a0, b1 - b0, g1 - g0, int(upto[a1] - upto[a0])), text, pairs[upto[a0] : upto[a1]]


_BUNDLE = "docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, sizes array<int>, pairs binary, held binary, ends binary, places binary, links binary"
_COUNTED = ["n_a", "n_b", "n_groups", "n_links"]


def _packed(numbers: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(numbers, np.int64).tobytes(), "zstd", asbytes=True)


def _unpacked(packed: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 8 * count, "zstd", asbytes=True), np.int64)


class _Bundle:
    """Some documents with their pairs: for each document, places in the list of all pairs, and links."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.chars, self.waiting = aligner, 0, 0
        self.ids: list[int | None] = []
        self.texts: list[tuple[int, str]] = []
        self.found: dict[int, tuple[np.ndarray, hashlib._Hash]] = {}
        self.pairs: list[np.ndarray] = []
        self.links: list[np.ndarray] = []

    def add(self, doc_id: int | None, text: str) -> None:
        for part in self.aligner.parts(text):
            self.texts.append((len(self.ids), part))
            self.waiting += len(part)
            if self.waiting >= SLICE_CHARS:
                self.settle()
        self.ids.append(doc_id)
        self.chars += len(text) + 8

    def settle(self) -> None:
        """Align the texts that wait."""
        keys = []
        for i, counts, groups, pairs in self.aligner.align([t for _, t in self.texts]):
            doc = self.texts[i][0]
            if doc in self.found:
                self.found[doc][1].update(b";")
            total, digest = self.found.setdefault(doc, (np.zeros(4, np.int64), hashlib.sha256()))
            total += counts
            digest.update(memoryview(groups)[:-1])
            keys.append(pairs + doc * self.aligner.kinds)
        if keys:
            pairs, links = np.unique(np.concatenate(keys), return_counts=True)
            self.pairs.append(pairs)
            self.links.append(links)
        self.texts, self.waiting = [], 0

    def row(self) -> pa.RecordBatch:
        self.settle()
        keys, at = np.unique(np.concatenate([np.zeros(0, np.int64), *self.pairs]), return_inverse=True)
        links = np.zeros(len(keys), np.int64)
        np.add.at(links, at, np.concatenate([np.zeros(0, np.int64), *self.links]))
        doc, pair = np.divmod(keys, self.aligner.kinds)
        pairs, places, held = np.unique(pair, return_inverse=True, return_counts=True)
        none = (np.zeros(4, np.int64), None)
        docs = []
        for i, doc_id in enumerate(self.ids):
            total, digest = self.found.get(i, none)
            docs.append({"doc_id": doc_id, **dict(zip(_COUNTED, total.tolist())), "groups_sha256": digest.hexdigest() if digest else ""})
        ends = np.searchsorted(doc, np.arange(len(docs)), "right")
        steps = np.diff(places, prepend=0)  # small within a document, so that they pack well
        kind = pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTED), ("groups_sha256", pa.string())])
        return pa.record_batch(
            [pa.array([docs], pa.list_(kind)), pa.array([[len(pairs), len(keys)]], pa.list_(pa.int32())),
             *([_packed(x)] for x in (pairs, held, ends, steps, links))],
            ["docs", "sizes", "pairs", "held", "ends", "places", "links"],
        )


@functools.lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)  # kept between the tasks of a Python worker


def align_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Align each document's tokens by two vocabularies, A (``byte_level``) and B (``pieces``).

    Both are paths that the driver reads: a byte-level vocabulary's JSON file and a SentencePiece
    model. A encodes a space and the text, B the text, before which it puts a space itself. Returns
    doc_id and

    * n_a, n_b, n_groups, n_links: tokens of A and B, groups between shared ends, linked tokens
    * n_best: links whose pair of ids is linked in as many documents as A's id ever is with one of B
    * count_sum: over the links, the number of documents that hold the pair of ids linked
    * groups_sha256: digest of ``a1,a2|b1;a3|b2,b3``, the ids of each group in order

    Texts that are null or empty, or that a vocabulary doesn't give back byte for byte, have no tokens:
    zeros and an empty digest. Every row has one result and counts as one document, repeated rows and
    null ids too. Long texts are encoded in parts. Other columns are not read.
    """
    with open(byte_level, encoding="utf-8") as file:
        definition = file.read()
    with open(pieces, "rb") as file:
        model = file.read()

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definition, model)
        bundle = _Bundle(aligner)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                bundle.add(doc_id.as_py(), text.as_py() or "")
                if bundle.chars >= BUNDLE_CHARS:
                    yield bundle.row()
                    bundle = _Bundle(aligner)
        if bundle.ids:
            yield bundle.row()

    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                pairs, held = (_unpacked(row[c], row["sizes"][0]) for c in ("pairs", "held"))
                yield pa.record_batch([np.full(len(pairs), row["bundle"]), pairs // width, pairs % width, held], ["bundle", "a", "b", "held"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    bundles = written(texts.mapInArrow(bundled, _BUNDLE).withColumn("bundle", F.monotonically_increasing_id()), "bundles")
    rows = bundles.select("bundle", "sizes", "pairs", "held").mapInArrow(listed, "bundle long, a long, b long, held long")
    counted = written(rows.select("bundle", "a", "b", F.sum("held").over(Window.partitionBy("a", "b")).alias("docs")), "pair-counts")
    most = counted.groupBy("a").agg(F.max("docs").alias("most"))  # at most one row for each id of A
    counted = counted.join(F.broadcast(most), "a").select(
        "bundle", (F.col("a") * width + F.col("b")).alias("pair"), "docs", (F.col("docs") == F.col("most")).alias("best")
    )

    def summed(bundle: pa.Table, counts: pa.Table) -> pa.Table:
        row = bundle.to_pylist()[0]
        counts = counts.sort_by("pair")  # the bundle's own pairs, each once
        places, links = (_unpacked(row[c], row["sizes"][1]) for c in ("places", "links"))
        places = np.cumsum(places)
        begins = np.concatenate([[0], _unpacked(row["ends"], len(row["docs"]))])
        table = pa.Table.from_pylist(row["docs"], pa.schema([(f, bundle.schema.field("docs").type.value_type.field(f).type) for f in ("doc_id", *_COUNTED, "groups_sha256")]))
        for name, value in (("n_best", counts["best"].to_numpy()), ("count_sum", counts["docs"].to_numpy())):
            upto = np.concatenate([[0], np.cumsum(links * value[places].astype(np.int64))])
            table = table.append_column(name, pa.array(np.diff(upto[begins])))
        return table.select(["doc_id", *_COUNTED, "n_best", "count_sum", "groups_sha256"])

    return bundles.groupBy("bundle").cogroup(counted.groupBy("bundle")).applyInArrow(
        summed, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )
