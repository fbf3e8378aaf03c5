"""Web archives (WARC 1.1) written by Spark, and a Merkle audit that finds where replicas differ.

Records are hashed, then ranges of records in the order of their offsets, up to one root for the archive.
Two replicas are compared from their roots down: only children of ranges that differ are read, so the
comparison's joins hold few nodes however large the archive is. In the ranges that differ, records are
matched by what they are, so that one that is lacking or added does not make those after it look damaged.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import re
import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.llm.store import written
from dimforge.session import scratch_path

#: Bytes of a file, about; a task reads one file at a time.
FILE_BYTES = 8 << 20
#: Children of a tree node.
FANOUT = 32

_END = b"\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)\r\n", re.I)
_ID = re.compile(rb"\r\nWARC-Record-ID: <urn:page:([^>]*)>\r\n")

#: How a gzip member begins, and the page id that ``_packed`` puts after that as its file name.
_MEMBER = re.compile(rb"\x1f\x8b\x08[\x00-\x1f]")
_NAME = re.compile(rb".{10}page-(-?\d*)", re.S)


def _packed(name: bytes, record: bytes) -> bytes:
    """``record`` as a gzip member that also names it outside the compressed bytes."""
    deflate = zlib.compressobj(wbits=-15)
    body = deflate.compress(record) + deflate.flush()
    return b"\x1f\x8b\x08\x08\0\0\0\0\0\xffpage-" + name + b"\0" + body + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)


def _lines(names: pa.Array, records: pa.Array) -> pa.Array:
    """Gzip members without their last byte, a NUL that the text writer adds as the line's end.

    A member ends with the record's length, so from 16 MB on an empty member has to follow.
    """
    out = []
    for name, record in zip(names.cast(pa.binary()), records.cast(pa.large_binary())):
        member = _packed(name.as_py(), record.as_py())
        out.append((member + _packed(name.as_py(), b"") if member[-1] else member)[:-1])
    return pa.array(out, pa.binary())


def write_warc(
    pages: DataFrame,
    path: str | None = None,
    date: str = "2024-01-01T00:00:00Z",
    file_bytes: int = FILE_BYTES,
    compression: str = "gzip",
) -> str:
    """Write ``pages`` (page_id, url, html) as WARC files of resource records and return their folder.

    Files are folders ``file=N`` with one part each, sorted by page_id. Null texts are empty; blanks
    and control characters in a URL become %20. Repeated rows give repeated records. The same pages
    give the same bytes. ``file_bytes`` is the size before compression. Each record is a gzip member
    of its own, so damage to a file costs only the records it hits; ``compression="none"`` leaves
    them plain.
    """
    path = path or scratch_path(pages.sparkSession, "warc")
    body = F.coalesce(F.col("html"), F.lit(""))
    total = pages.agg(F.sum(F.octet_length(body) + 300)).first()[0] or 0
    files = max(1, math.ceil(total / file_bytes))
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), name,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    value, end = F.concat(head, body), _END.decode()
    if compression == "gzip":
        value, end = F.arrow_udf(_lines, "binary")(name, F.concat(value, F.lit(end))), "\0"
    elif compression != "none":
        raise ValueError(f"compression is gzip or none, not {compression}")
    records = pages.select(F.pmod(F.xxhash64("page_id", "url"), F.lit(files)).cast("int").alias("file"), "page_id", value.alias("value"))
    ordered = records.repartition(files, "file").sortWithinPartitions("file", "page_id", "value")
    ordered.select("file", F.col("value").cast("string")).write.partitionBy("file").option("lineSep", end).text(path, compression="none")
    return path


def _unpacked(content: bytes, at: int, step: int) -> tuple[bytes, int]:
    """What can be read of the gzip member at ``at``, and where it ends; 0 if it is damaged."""
    unpack, out = zlib.decompressobj(wbits=31), []
    try:
        for low in range(at, len(content), step):
            out.append(unpack.decompress(content[low : low + step]))
            if unpack.eof:
                return b"".join(out), min(low + step, len(content)) - len(unpack.unused_data)
    except zlib.error:
        if step > 16:  # a failing step gives nothing, so small ones come closer to the damage
            return _unpacked(content, at, 16)
    return b"".join(out), 0


def _members(content: bytes, step: int = 1 << 14) -> Iterator[tuple[bytes, bytes]]:
    """(readable bytes, b"") of each gzip member, with its stored bytes if it is damaged.

    A damaged member lasts until the next one begins. A file that is not compressed is one member.
    """
    if content.startswith(b"WARC/") or not _MEMBER.search(content):
        yield content, b""
        return
    at = 0
    while at < len(content):
        text, end = _unpacked(content, at, step)
        if end:
            yield text, b""
        else:
            after = _MEMBER.search(content, at + 1)
            end = after.start() if after else len(content)
            yield text, content[at:end]
        at = end


def _plain(content: bytes, step: int = 1 << 14) -> bytes:
    """The bytes of a file, unpacked if it is compressed, without those that damage makes unreadable."""
    return b"".join(text for text, _ in _members(content, step))


def _records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, bytes) of each record; what cannot be read as one lasts until the next begins."""
    at = 0
    while at < len(content):
        head = content.find(_END, at)
        size = _LENGTH.search(content, at, head + 2) if head >= 0 else None
        end = head + 4 + int(size[1]) + 4 if size else -1
        if not size or content[end - 4 : end] != _END:
            end = content.find(b"WARC/1.1\r\n", at + 1)
            end = len(content) if end < 0 else end
        yield at, content[at:end]
        at = end


def _page(name: re.Match[bytes] | None) -> int | None:
    """The page id that was found, if it is a number that a long column can hold."""
    page = int(name[1]) if name and re.fullmatch(rb"-?\d{1,19}", name[1]) else None
    return page if page is not None and -(1 << 63) <= page < 1 << 63 else None


def _hashed(content: bytes) -> Iterator[tuple[int | None, int, int, bytes]]:
    """(page_id, offset, length, digest) of each record of a file.

    A damaged record is named by its gzip member, and its digest is that of the stored bytes.
    """
    start, intact = 0, []
    for text, stored in itertools.chain(_members(content), [(b"", b"")]):
        name = _NAME.match(stored)
        if not name:
            intact.append(text)
            if text and not stored:
                continue
        run = b"".join(intact)
        found = [(_page(_ID.search(r, 0, 400)), start + at, len(r), hashlib.sha256(r).digest()) for at, r in _records(run)]
        start, intact = start + len(run), []
        if name:
            found.append((_page(name), start, len(text), hashlib.sha256(stored).digest()))
            start += len(text)
        elif stored:  # of several records: the one that the damage cuts off
            last = found.pop() if text else (None, start, 0, b"")
            found.append((*last[:3], hashlib.sha256(stored).digest()))
        yield from found


def record_hashes(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of an archive: file, place, page_id, offset, length, digest."""
    schema = pa.schema([("file", pa.int32()), ("place", pa.int64()), ("page_id", pa.int64()), ("offset", pa.int64()), ("length", pa.int64()), ("digest", pa.binary())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows = [(file, place, *record) for place, record in enumerate(_hashed(content.as_py()))]
                yield pa.record_batch([list(c) for c in zip(*rows)] if rows else [[]] * 6, schema=schema)

    files = spark.read.format("binaryFile").load(path).select(F.regexp_extract("path", "file=([0-9]+)/", 1).cast("int"), "content")
    return written(files.mapInArrow(each, "file int, place long, page_id long, offset long, length long, digest binary"), "records")


def _above(nodes: DataFrame, file: Column, place: Column) -> DataFrame:
    """The parents (file, place, digest) of tree nodes, each with one hash of its children in their order."""
    children = F.array_sort(F.collect_list(F.struct("file", "place", "digest")))
    lines = F.transform(children, lambda c: F.concat_ws(":", c["file"], c["place"], F.hex(c["digest"])))
    joint = F.unhex(F.sha2(F.concat_ws(",", lines), 256))
    return written(nodes.groupBy(file.alias("file"), place.alias("place")).agg(joint.alias("digest")), "ranges")


def differing_ranges(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Ranges of ``FANOUT`` records that are not the same in both replicas: file, range (counted in its file).

    Each replica gets a tree. Its leaves are ranges of records in the order of their offsets; above them are
    ranges of ranges up to one node a file, and ranges of files up to the root. Hashes are compared from the
    root down, and only children of nodes that differ are looked at.
    """
    deepest = [x.agg(F.max("place"), F.max("file")).first() for x in (ours, theirs)]
    places, files = (max((r[i] or 0) for r in deepest) for i in (0, 1))
    up = lambda c: F.floor(F.col(c) / FANOUT).cast("long")
    same = lambda c: F.col(c).cast("long")
    steps = [(same("file"), up("place"))]
    while places >= FANOUT ** len(steps):
        steps.append((same("file"), up("place")))
    while files > 0:
        steps.append((up("file"), same("place")))
        files //= FANOUT
    levels, nodes = [], (ours, theirs)
    for step in steps:
        nodes = [_above(x, *step) for x in nodes]
        levels.append(nodes)
    found = None
    for level in reversed(range(len(steps))):
        a, b = levels[level]
        if found is not None:
            file, place = steps[level + 1]
            a, b = (x.withColumns({"up_file": file, "up_place": place}).join(found, ["up_file", "up_place"], "left_semi") for x in (a, b))
        both = a.select("file", "place", F.col("digest").alias("ours")).join(b.select("file", "place", F.col("digest").alias("theirs")), ["file", "place"], "full")
        differ = both.filter(~F.col("ours").eqNullSafe(F.col("theirs")))
        found = written(differ.select(F.col("file").alias("up_file"), F.col("place").alias("up_place")), "differing")
    return found.select(F.col("up_file").alias("file"), F.col("up_place").alias("range"))


def _uneven(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Digests that one side has more often than the other, and how often both have them: digest, shared."""
    a, b = (x.groupBy("digest").agg(F.count(F.lit(1)).alias(name)) for x, name in ((ours, "own"), (theirs, "other")))
    own, other = (F.coalesce(F.col(c), F.lit(0)) for c in ("own", "other"))
    return written(a.join(b, "digest", "full").filter(own != other).select("digest", F.least(own, other).alias("shared")), "uneven")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Every record of either replica with its state: intact, differs, missing or extra.

    Both are results of ``record_hashes``. All records in ranges that are the same in both trees are
    intact. Within the others, a record is intact if the other replica has an equal one, and ``moved`` if
    that stands at another place. Of the rest, those of one page_id are matched in their order and differ;
    what is left, and any without a page_id, is missing in ``theirs`` or extra there. File, place, offset
    and length are those of ``ours``, or of ``theirs`` for extra records.

    A record that is lacking or added shifts those after it in its file, so their ranges are looked at too.
    """
    ranges = differing_ranges(ours, theirs)
    fields = ["file", "place", "page_id", "offset", "length", "digest"]
    ranged = lambda x: x.select(*fields, F.floor(F.col("place") / FANOUT).cast("long").alias("range"))
    near, far = (ranged(x).join(ranges, ["file", "range"], "left_semi") for x in (ours, theirs))
    there = far.select("file", "place", "digest", F.lit(False).alias("moved"))
    near = written(near.join(there, ["file", "place", "digest"], "left").withColumn("moved", F.col("moved").isNull()), "suspects")
    wrong = _uneven(near, far)
    number = lambda key: F.row_number().over(Window.partitionBy(key).orderBy("file", "place"))
    mine, other = (x.join(wrong, "digest").withColumn("copy", number("digest")) for x in (near, far))
    alone = lambda x, name: x.filter("copy > shared").select("page_id", number("page_id").alias("nth"), F.struct(*fields).alias(name))
    both = alone(mine, "own").join(alone(other, "other"), ["page_id", "nth"], "full")
    record = F.coalesce("own", "other")
    state = F.when(F.col("own").isNull(), "extra").when(F.col("other").isNull(), "missing").otherwise("differs")
    intact = (
        ranged(ours).join(ranges, ["file", "range"], "left_anti").select(*fields, F.lit(False).alias("moved"))
        .unionByName(near.join(wrong, "digest", "left_anti").select(*fields, "moved"))
        .unionByName(mine.filter("copy <= shared").select(*fields, "moved"))
    )
    every = intact.withColumn("state", F.lit("intact")).unionByName(
        both.select(*[record[c].alias(c) for c in fields], F.lit(False).alias("moved"), state.alias("state"))
    )
    return every.select("file", "place", "page_id", "offset", "length", F.lower(F.hex("digest")).alias("sha256"), "state", "moved")
