"""Score text quality with random-indexing word vectors and a small calibrated network.

Every word has a fixed sparse index vector of +1 and -1, drawn by its hash. A word's vector is the sum of
the index vectors of its neighbours, over every place where it stands in the whole corpus, so words in
like company have like vectors, also where no label names them. Words share a table of fixed size by
their hash. A document is the mean of its words' vectors, and next to it the means of the index vectors
of the words themselves, of their last three bytes and of pairs of words.
A two-layer network learns from a bounded sample of labelled documents, and a temperature fitted on
a held-back part of the sample turns its output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import mix, slices, split_words

#: Length of each of a document's three pooled vectors, and non-zero entries of a word's vector.
WIDTH, ENTRIES = 128, 4

#: Rows of the table of word vectors, their length, and how many neighbours on each side count.
ROWS, LENGTH, REACH = 1 << 14, 64, 2
#: Rows of the table that travel together.
_PART = 256

#: Words without meaning that every mean counts in, so that a few odd words decide little.
SHRINK = 1


def _rows_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(50)).astype(np.int64)


def neighbour_sums(columns: Iterator[pa.Array]) -> np.ndarray:
    """For each row of the table, the sum of the index vectors of its words' neighbours."""
    total = np.zeros(ROWS * LENGTH, np.int64)
    for column in columns:
        for _, _, data, offsets in slices(column):
            words = split_words(data, offsets)
            text, hashes = words.text_of, words.hashes()
            rows, bits = _rows_of(hashes) * LENGTH, mix(hashes)
            for apart in range(1, REACH + 1):
                near = np.flatnonzero(text[apart:] == text[:-apart])
                for own, other in ((near, near + apart), (near + apart, near)):
                    for entry in range(ENTRIES):
                        place = (bits[other] >> np.uint64(16 * entry)).astype(np.int64) & (2 * LENGTH - 1)
                        total += np.bincount(rows[own] + (place >> 1), 2.0 * (place & 1) - 1, len(total)).astype(np.int64)
    return total.reshape(ROWS, LENGTH)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The table of word vectors, each of length 1 or 0, from all texts of ``docs``.

    Each task sums up its texts. The sums are added in parts of the table, so the driver gets one table.
    """

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = neighbour_sums(b.column(0) for b in batches)
        parts = [p for p in range(ROWS // _PART) if total[p * _PART : (p + 1) * _PART].any()]
        yield pa.record_batch([pa.array(parts, pa.int32()), pa.array([total[p * _PART : (p + 1) * _PART].tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(sums.as_py(), np.int64)
        yield pa.record_batch([pa.array([*total], pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())], ["part", "sums"])

    kind, table = "part int, sums binary", np.zeros((ROWS, LENGTH))
    for r in docs.select(F.col("text").cast("string")).mapInArrow(summed, kind).repartition("part").mapInArrow(added, kind).collect():
        table[r.part * _PART : (r.part + 1) * _PART] = np.frombuffer(r.sums, np.int64).reshape(_PART, LENGTH)
    return (table / np.maximum(np.sqrt((table**2).sum(1, keepdims=True)), 1)).astype(np.float32)


def pooled_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for each text: the means of its words' vectors, then the logarithm of their number.

    ``vectors`` is the table of word vectors.
    """
    out = np.zeros((len(column), 3 * WIDTH + LENGTH + 1), np.float32)
    for low, high, data, offsets in slices(column):
        words = split_words(data, offsets)
        if not len(words.starts):
            continue
        text, hashes = words.text_of, words.hashes()
        padded = np.concatenate([np.zeros(3, np.uint64), data.astype(np.uint64)])
        ending = np.zeros(len(hashes), np.uint64)
        for back in range(3):
            inside = words.ends - words.starts > back
            ending += (padded[words.ends + 2 - back] * inside) << np.uint64(8 * back)
        followed = text[1:] == text[:-1]
        context = mix((hashes[1:] ^ hashes[:-1])[followed])  # the same for every word that repeats
        for kind, (of, items) in enumerate(((text, hashes), (text, ending), (text[:-1][followed], context))):
            bits = mix(items ^ np.uint64(kind << 60))
            total = np.zeros((high - low) * WIDTH)
            for entry in range(ENTRIES):
                place = (bits >> np.uint64(16 * entry)).astype(np.int64) & (2 * WIDTH - 1)
                total += np.bincount(of * WIDTH + (place >> 1), 2.0 * (place & 1) - 1, len(total))
            out[low:high, kind * WIDTH : (kind + 1) * WIDTH] = total.reshape(-1, WIDTH)
        some = np.flatnonzero(words.counts)
        out[low + some, 3 * WIDTH : -1] = np.add.reduceat(vectors[_rows_of(hashes)], words.first[some])
        count = words.counts[:, None]
        out[low:high, :-1] /= count + SHRINK
        out[low:high, -1:] = np.log1p(count)
    return out


@dataclass
class QualityModel:
    """A network with one hidden layer; without weights it always answers ``prior``."""

    prior: float
    vectors: np.ndarray | None = None
    mean: np.ndarray | None = None
    scale: np.ndarray | None = None
    layers: tuple[np.ndarray, ...] = ()
    temperature: float = 1.0

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        hidden_w, hidden_b, out_w, out_b = self.layers
        return np.tanh((vectors - self.mean) / self.scale @ hidden_w + hidden_b) @ out_w + out_b

    def scores(self, texts: pa.Array) -> np.ndarray:
        if not self.layers:
            return np.full(len(texts), self.prior)
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled_vectors(texts, self.vectors)).astype(np.float64) / self.temperature, -500, 500)))


def train(vectors: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 5) -> QualityModel:
    """Fit the network with Adam, then its temperature on every fifth row, which it has not seen."""
    prior = float((labels.sum() + 1) / (len(labels) + 2))
    back = np.arange(len(labels)) % 5 == 4
    if len(set(labels[~back].tolist())) < 2 or not back.any():
        return QualityModel(prior)
    x, y = vectors[~back], labels[~back].astype(np.float32)
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    draw = np.random.default_rng(seed)
    width = x.shape[1]
    layers = [
        (draw.normal(size=(width, hidden)) / np.sqrt(width)).astype(np.float32), np.zeros(hidden, np.float32),
        (draw.normal(size=hidden) / np.sqrt(hidden)).astype(np.float32), np.zeros(1, np.float32),
    ]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in layers]
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(y))
        for low in range(0, len(y), 128):
            rows = order[low : low + 128]
            inner = np.tanh(x[rows] @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-(inner @ layers[2] + layers[3]))) - y[rows]) / len(rows)
            through = np.outer(error, layers[2]) * (1 - inner**2)
            slopes = (x[rows].T @ through, through.sum(0), inner.T @ error, error.sum(keepdims=True))
            step += 1
            for p, (first, second), slope in zip(layers, moments, slopes):
                slope = slope + 1e-3 * p
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                p -= 2e-3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    model = QualityModel(prior, None, mean, scale, tuple(layers))
    raw, held = model.logits(vectors[back]).astype(np.float64), labels[back]
    loss = lambda t: np.logaddexp(0, -(2 * held - 1) * raw / t).mean()
    model.temperature = float(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000, seed: int = 3) -> QualityModel:
    """Learn from at most ``sample`` rows of ``labels`` (doc_id, quality) and the texts they name.

    Word vectors come from all texts of ``docs``. The sample is drawn by a hash of doc_id. Rows with a
    null in either column are left out; of several labels of one document the smallest counts. With no
    usable rows, or one label only, the model answers the smoothed share of label 1.
    """
    table = word_vectors(docs)
    chosen = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
        .filter("doc_id is not null and quality is not null")
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample)
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([v.tobytes() for v in pooled_vectors(batch.column(2), table)], pa.binary())
            yield pa.record_batch([batch.column(0), batch.column(1), rows], ["doc_id", "quality", "vector"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = (
        texts.join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows of two numbers
        .select("doc_id", "quality", "text")
        .mapInArrow(each, "doc_id long, quality int, vector binary")
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, bytes(r.vector)))
    vectors = np.frombuffer(b"".join(r.vector for r in rows), np.float32).reshape(len(rows), 3 * WIDTH + LENGTH + 1)
    model = train(vectors, np.array([r.quality for r in rows], np.int64))
    model.vectors = table
    return model


def score_quality(docs: DataFrame, model: QualityModel, name: str = "quality_score") -> DataFrame:
    """``docs`` with ``name``, 0 to 1, from the whole text; null and empty texts get one too.

    An input column of that name is replaced.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() != name.lower()])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return kept.withColumn(name, score(F.col("text").cast("string")))
