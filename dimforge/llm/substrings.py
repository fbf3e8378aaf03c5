"""Remove passages that repeat across or within documents, found by hashes of word windows.

Every run of ``window`` consecutive words is an edge. Edges are not handled one by one: as long as the
smallest hash among its shorter word runs stays the same, a document's edges form a path, and this
anchor is also the same wherever an edge occurs. Edges are equal if their hashes are; no words are
compared. A path travels as one row to where its anchor's paths meet. There its edges are compared and
each one's first source coordinates (doc_id, place) decide which occurrence stays; the others come back
as spans that a join brings to their documents. Anchors with very many paths, such as those of a line that stands in many
documents, are split by their edges' hashes: equal edges still meet, and no task holds all of them.

Edges that a task has already met earlier in its own texts are settled there. So a passage that very
many documents share sends one row from each task's share of texts, not one from each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import mix, slices, split_words, window_hashes

#: Bytes of text whose repeats are settled in the task that reads them.
SHARE_BYTES = 4 << 20

#: An anchor with more paths than this is split into so many parts.
CROWD, PARTS = 10_000, 1 << 12
#: Paths of an anchor in about a megabyte of text from which on they are counted.
COUNTED = 4

PATHS = "anchor long, doc_id long, version long, start int, size int, edges binary"
SPANS = "doc_id long, version long, start int, size int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    now, size = values, 1
    while size * 2 <= width:
        now, size = np.minimum(now[:-size], now[size:]), size * 2
    rest = width - size
    return np.minimum(now[: len(now) - rest], now[rest:])


def _edges(column: pa.Array, window: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(text number, place, edge hash, anchor hash) of all windows, for slices of a column."""
    for low, _, data, offsets in slices(column):
        words = split_words(data, offsets)
        if len(words.starts) < window:
            continue
        hashes, text = words.hashes(), words.text_of
        inside = np.flatnonzero(text[: 1 - window or None] == text[window - 1 :])
        anchors = _smallest(window_hashes(hashes, anchor), window - anchor + 1)
        yield text[inside] + low, inside - words.first[text[inside]], window_hashes(hashes, window)[inside], anchors[inside]


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a run begins: rows in which a column changes, or the last one does not grow by one."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = columns[-1][1:] != columns[-1][:-1] + 1
    for c in columns[:-1]:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _first_of(*keys: np.ndarray) -> np.ndarray:
    """For each row, the number of the first row that has the same keys."""
    order = np.lexsort(keys)  # stable
    new = np.ones(len(order), bool)
    for n, k in enumerate(keys):
        differs = k[order[1:]] != k[order[:-1]]
        new[1:] = differs | new[1:] if n else differs
    out = np.empty(len(order), np.int64)
    out[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return out


def _crowds(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """(anchor, paths) of the anchors that are frequent in a slice of the texts."""
    for batch in batches:
        for text, place, _, near in _edges(batch.column(0), window, anchor):
            if len(near):
                anchors, paths = np.unique(near[_runs(text, near, place)], return_counts=True)
                often = paths >= COUNTED
                yield pa.record_batch([anchors[often].view(np.int64), paths[often]], ["anchor", "paths"])


def crowded_anchors(docs: DataFrame, window: int, anchor: int, crowd: int) -> np.ndarray:
    """Sorted anchors with more than ``crowd`` paths; there are at most 1 / ``crowd`` as many as paths."""
    counts = docs.select("text").mapInArrow(lambda b: _crowds(b, window, anchor), "anchor long, paths long")
    found = counts.groupBy("anchor").agg(F.sum("paths").alias("paths")).filter(F.col("paths") > crowd).select("anchor").collect()
    return np.sort(np.array([r.anchor for r in found], np.int64).view(np.uint64))


def _paths(batches: Iterator[pa.RecordBatch], window: int, anchor: int, crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Paths of edges not met before in the share of texts, and spans (without edges) of the others."""
    names = ["anchor", "doc_id", "version", "start", "size", "edges"]
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("doc_id", "ascending"), ("version", "ascending")]).combine_chunks()
        ids, versions = (table[c].to_numpy() for c in ("doc_id", "version"))
        again = np.append(False, (ids[1:] == ids[:-1]) & (versions[1:] == versions[:-1]))
        keep = np.flatnonzero(~again)  # a row that is there twice is one text
        table, ids, versions = table.take(pa.array(keep)), ids[keep], versions[keep]
        texts = table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"]
        texts = texts.cast(pa.large_string())
        for low, high, _, _ in slices(texts, SHARE_BYTES):
            found = list(_edges(texts[low:high], window, anchor))
            if not found:
                continue
            text, place, edge, near = (np.concatenate(c) for c in zip(*found))
            text += low
            split = np.isin(near, crowded)
            near[split] = mix(near[split] + edge[split] % np.uint64(PARTS))
            old = _first_of(edge) != np.arange(len(edge))
            for rows in (np.flatnonzero(~old), np.flatnonzero(old)):
                if not len(rows):
                    continue
                fresh = not old[rows[0]]
                # Spans take the way of their document's hash, so that they spread out too.
                key = near[rows] if fresh else (ids[text[rows]] * 0x9E3779B1).view(np.uint64)
                first = _runs(text[rows], key, place[rows])
                size = np.diff(np.append(first, len(rows)))
                if fresh:  # six bytes of each edge's hash; the anchor's eight come on top
                    packed = np.ascontiguousarray(edge[rows].astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:])
                    ends = np.append(first, len(rows)).astype(np.int32) * 6
                    edges = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
                else:
                    edges = pa.nulls(len(first), pa.binary())
                at = rows[first]
                columns = [key[first].view(np.int64), ids[text[at]], versions[text[at]], place[at].astype(np.int32), size.astype(np.int32), edges]
                yield from pa.table(columns, names).to_batches(100_000)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of edges that occur earlier; rows come sorted by anchor and source coordinates."""
    names = ["doc_id", "version", "start", "size"]
    last = None
    # The edges met so far at the anchor that goes on, with their first source coordinates.
    known = [np.zeros(0, kind) for kind in (np.uint64, np.int64, np.int64, np.int64)]
    for batch in batches:
        anchor, ids, versions, start, size = (batch.column(i).to_numpy() for i in range(5))
        edges = batch.column(5)
        done = edges.is_null().to_numpy(zero_copy_only=False)
        yield pa.record_batch([c[done] for c in (ids, versions, start, size)], names)
        shared = np.zeros(len(anchor), bool)
        equal = anchor[1:] == anchor[:-1]
        shared[1:] |= equal
        shared[:-1] |= equal
        shared |= (anchor == last) | (anchor == anchor[-1])
        rows = np.flatnonzero(shared & ~done)
        if not len(rows):
            if anchor[-1] != last:
                last, known = anchor[-1], [k[:0] for k in known]
            continue
        packed = edges.take(pa.array(rows))
        data = np.frombuffer(packed.buffers()[2] or b"", np.uint8)[: 6 * size[rows].sum()].reshape(-1, 6)
        edge = np.zeros((len(data), 8), np.uint8)
        edge[:, :6] = data
        edge = edge.view("<u8").ravel().astype(np.uint64)
        row = np.repeat(rows, size[rows])
        place = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])
        now = [edge, ids[row], versions[row], place]
        every = [np.concatenate([k, n]) for k, n in zip(known, now)]
        near = np.concatenate([np.full(len(known[0]), last or 0, np.int64), anchor[row]])
        first = _first_of(every[0], near)
        # Equal coordinates are the same place of a row that is there twice.
        old = np.any([c != c[first] for c in every[1:]], axis=0)[len(known[0]) :]
        ending = (first == np.arange(len(first))) & (near == anchor[-1])
        known, last = [c[ending] for c in every], anchor[-1]
        row, place = row[old], place[old]
        if len(row):
            first = _runs(row, place)
            length = np.diff(np.append(first, len(row)))
            at = row[first]
            yield pa.record_batch([ids[at], versions[at], place[first].astype(np.int32), length.astype(np.int32)], names)


def repeated_spans(docs: DataFrame, window: int = 20, anchor: int = 8, crowd: int = CROWD) -> DataFrame:
    """Runs of windows that occur earlier in the corpus: doc_id, version, start, size.

    ``docs`` has doc_id, version and text without nulls in the first two; they order the documents.
    ``start`` is the first word of the first of ``size`` consecutive windows. Anchors with more than
    ``crowd`` paths are split.
    """
    crowded = crowded_anchors(docs, window, anchor, crowd)
    paths = docs.select("doc_id", "version", "text").mapInArrow(lambda b: _paths(b, window, anchor, crowded), PATHS)
    met = paths.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "start")
    return met.mapInArrow(_settle, SPANS)


def _without(text: bytes, spans: list[dict] | None, window: int) -> tuple[int, int, str]:
    """Number of words, number of covered words, and the other words joined by one space."""
    words = text.split()
    if not spans:
        return len(words), 0, b" ".join(words).decode()
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, [s["start"] for s in spans], 1)
    np.add.at(covered, [s["start"] + s["size"] + window - 1 for s in spans], -1)
    kept = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
    return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Cut every passage of ``window`` words or more that occurs earlier: doc_id, text, n_words, n_removed.

    Earlier means in a smaller doc_id, or before in the same document. Each word of a repeated window
    goes, and windows are judged on the input, not on what is left. ``text`` has the other words,
    joined by one space. Every row has one result. Null texts are empty. Null ids come before all
    others. Rows of one id with different texts are ordered by a hash of the text; rows equal in both
    are one document, and none of them counts as earlier than the other.
    """
    least = F.lit(-(1 << 63)).cast("long")
    texts = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), least).alias("id"), F.xxhash64("text").alias("version"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    spans = (
        repeated_spans(texts.select(F.col("id").alias("doc_id"), "version", "text"), window)
        .groupBy(F.col("doc_id").alias("id"), "version")
        .agg(F.collect_list(F.struct("start", "size")).alias("spans"))
    )

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column(1).cast(pa.binary()), batch.column(2))
            count, removed, kept = zip(*(_without(t.as_py(), s.as_py(), window) for t, s in rows)) if len(batch) else ((), (), ())
            columns = [batch.column(0), pa.array(kept, pa.string()), pa.array(count, pa.int64()), pa.array(removed, pa.int64())]
            yield pa.record_batch(columns, ["doc_id", "text", "n_words", "n_removed"])

    joined = texts.join(spans, ["id", "version"], "left").select(F.col("doc_id").cast("long"), "text", "spans")
    return joined.mapInArrow(each, "doc_id long, text string, n_words long, n_removed long")
