"""Shuffle a corpus into training shards with an external shuffle in two passes.

First pass: a seeded hash scatters the records over buckets small enough for a task's memory.
Second pass: each bucket is put into random order in memory (``shuffle`` on an array is a
Fisher-Yates shuffle) and written. The buckets one after another are one random order of the whole
corpus, which is cut into shards whose record counts differ by at most one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import scratch_path

#: Bytes of text that one bucket holds on average; a task keeps a few times as much in memory.
BUCKET_BYTES = 16 << 20


def record_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for null) plus 8 for the record's length field."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(
    docs: DataFrame, shards: int, path: str | None = None, seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Write ``docs`` shuffled into ``shards`` shards under ``path`` and return them as a table.

    The result has the input's columns plus ``shard`` (from 0) and ``slot`` (the record's place in
    its shard, gapless from 0); input columns of these two names are replaced. Each shard is a
    folder ``shard=N`` whose files are sorted by slot. Every record is kept, repeated rows and rows
    with null ids or texts too; rows equal in all columns meet in one bucket. The order depends on
    the records, the seed and the bucket count only, so a repeated run or task writes the same. An
    empty table gives an empty result. ``path`` defaults to a new folder under the checkpoint folder.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "shards")
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    total = docs.agg(F.count(F.lit(1)).alias("rows"), F.sum(record_size()).alias("bytes")).first()
    buckets = max(1, math.ceil((total["bytes"] or 0) / bucket_bytes))

    records = docs.select(
        F.xxhash64(F.lit(seed), *kept).alias("tag"), F.struct(*kept).alias("record")
    ).withColumn("bucket", F.pmod("tag", F.lit(buckets)))
    # One row for each bucket: where its records begin in the order of the whole corpus.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    begins = records.groupBy("bucket").count().select(
        "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("begin")
    )
    shuffled = (
        records.repartition(buckets, "bucket")
        .groupBy("bucket")
        .agg(F.array_sort(F.collect_list(F.struct("tag", "record"))).alias("records"))
        .join(begins, "bucket")
        .sortWithinPartitions("bucket")  # the random numbers follow the order of rows in a task
        .select("begin", F.shuffle("records", F.lit(seed)).alias("records"))
        .select("begin", F.posexplode("records").alias("place", "entry"))
    )
    # Shard s takes the places from ceil(s * rows / shards) up to the next shard's first.
    rows = max(1, total["rows"])
    out = (
        shuffled.withColumn("shard", F.expr(f"int((begin + place) * {shards} div {rows})"))
        .withColumn("slot", F.expr(f"begin + place - (shard * bigint({rows}) + {shards - 1}) div {shards}"))
        .select("entry.record.*", "slot", "shard")
    )
    out.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)
