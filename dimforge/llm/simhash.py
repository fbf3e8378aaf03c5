"""Near-duplicate documents by SimHash fingerprints and a pigeonring search.

A fingerprint's 64 bits are cut into ``bits + 1`` segments that form a ring. If two fingerprints
differ in at most ``bits`` bits, some segment starts a chain along the ring in which the first n
segments together differ in at most n * bits / (bits + 1) bits, for every n. So one segment is equal
and the next differs in one bit at most. These two segments are the join key, with each one-bit
change of the second spelled out on one side: the search is an equality join whose size follows the
number of fingerprints. The longer chains are checked before the whole distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import connected_components
from dimforge.llm.store import written

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1
_LANES = 256 * np.arange(8)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included, as an unsigned 64-bit number.

    A-Z count as lower case. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(first, last)], "<u8")
    lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
    ones = (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and fingerprint (a signed long) of each row; null texts count as empty."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        each, "doc_id long, fingerprint long"
    )


def near_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Pairs a < b of different values of ``prints`` (fingerprint) that differ in up to ``bits`` bits."""
    borders = [64 * i // (bits + 1) for i in range(bits + 2)]
    widths = [b - a for a, b in zip(borders, borders[1:])]
    masks = [((1 << w) - 1) << a for a, w in zip(borders, widths)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    ring = range(bits + 1)
    after = lambda i, n: [(i + k) % (bits + 1) for k in range(n)]

    both = [signed(sum(masks[j] for j in set(after(i, 2)))) for i in ring]
    flips = [[0, *(signed(1 << b) for b in range(borders[j], borders[j + 1]))] for j in (after(i, 2)[-1] for i in ring)]
    one = F.array(*[F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(both[i])).alias("key")) for i in ring])

    def changed(i: int) -> Column:
        key = lambda flip: F.col("fingerprint").bitwiseXOR(flip).bitwiseAND(F.lit(both[i]))
        return F.transform(F.lit(flips[i]).cast("array<bigint>"), lambda flip: F.struct(F.lit(i).alias("start"), key(flip).alias("key")))

    other = F.concat(*[changed(i) for i in ring])
    left = prints.select(F.col("fingerprint").alias("a"), F.inline(one))
    right = prints.select(F.col("fingerprint").alias("b"), F.inline(other).alias("start_b", "key_b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in ring:
        within = F.lit(True)
        for n in range(3, bits + 1):
            mask = signed(sum(masks[j] for j in after(i, n)))
            within &= F.bit_count(differ.bitwiseAND(F.lit(mask))) <= n * bits // (bits + 1)
        chain |= (F.col("start") == i) & within
    same = (F.col("start") == F.col("start_b")) & (F.col("key") == F.col("key_b")) & (F.col("a") < F.col("b"))
    # Both sides hold many rows for each fingerprint, which size estimates leave out: neither may be broadcast.
    return left.join(right.hint("merge"), same & chain & (F.bit_count(differ) <= bits)).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id that links lead to, the document's own included. Equal
    fingerprints are one node of the graph, so copies are never paired with each other. Every row has
    one result, repeated rows too. Texts without words share the fingerprint 0. Null ids never name a
    group, unless it has no other.
    """
    found = written(fingerprints(docs, shingle), "fingerprints")
    nodes = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "nodes")
    # Nodes and groups grow with the documents, so none of them is broadcast.
    roots = connected_components(near_fingerprints(nodes, bits))
    rooted = nodes.join(roots.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = rooted.join(names.hint("merge"), "root").select("fingerprint", "component_id")
    return found.join(groups.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
