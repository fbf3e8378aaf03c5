"""From raw documents to training shards in five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import decontamination, mixing, quality, sharding, simhash
from dimforge.llm.jobs import SHARDS, held_out
from dimforge.llm.store import written

#: Names of helper columns while a stage runs.
KEY, COPIES, SCORE = "__row", "__copies", "__quality"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), SCORE)
    return scored.filter(F.col(SCORE) >= 0.3).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add a 128-bit key that is never null and that only rows equal in id and text share."""
    doc_id, text = F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce(F.concat(F.lit("="), F.col("text")), F.lit(""))
    return docs.withColumn(KEY, F.md5(F.concat(doc_id, F.lit(":"), text)))


def _as_ids(docs: DataFrame) -> DataFrame:
    """The documents as the operators read them, with the key in place of the id."""
    return docs.select(F.col(KEY).alias("doc_id"), "text", "source")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row.

    Groups are named by a 64-bit hash. Ids and texts are compared too, so two documents that share a
    hash by chance both stay.
    """
    hashed = docs.withColumn(KEY, F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(_as_ids(hashed), shingle=3, bits=3)
    first = groups.select(F.col("component_id").alias(KEY)).distinct()
    return hashed.join(first.hint("merge"), KEY, "left_semi").dropDuplicates([KEY, "doc_id", "text"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    keyed = _keyed(docs)
    leaks = decontamination.find_benchmark_items(_as_ids(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Rows equal in id and text are taken equally often.
    """
    keyed = _keyed(docs)
    copies = mixing.mix_sources(_as_ids(keyed)).groupBy(F.col("doc_id").alias(KEY)).agg(F.max("copies").alias(COPIES))
    repeated = keyed.join(copies, KEY).withColumn(COPIES, F.explode(F.array_repeat(F.lit(1), F.col(COPIES))))
    return repeated.select(*docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the mix into training shards."""
    return sharding.write_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
