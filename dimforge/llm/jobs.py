"""Named corpus jobs: each takes (spark, folder of Parquet tables) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import alignment, chat, clusters, decontamination, mixing, quality, secrets, sharding, simhash, substrings, tokens, topk

SHARDS = 24


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents shuffled into 24 shards whose record counts differ by at most one."""
    shards = sharding.write_shards(_table(spark, source_dir, "documents").select("doc_id", "text"), SHARDS)
    return shards.select(
        "doc_id", sharding.record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: counts and digests of the turns and of the texts to learn.

    Every text between the spans' ends is unescaped, so equal digests show that nothing was lost.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        row = lambda: pa.record_batch([[now[0]], [now[1]], [now[2].hexdigest()], [now[3]], [now[4].hexdigest()], [now[5]]], schema)
        schema = pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()))))
        for batch in batches:
            for piece in batch.to_pylist():
                if piece["piece"] == 0:
                    if now:
                        yield row()
                    now = [piece["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in chat.read_turns(piece["text"]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                for span in piece["loss"]:
                    text = chat.unescaped(piece["text"][span["start"] : span["end"]])
                    now[3] += len(text)
                    now[4].update(text.encode())
                now[5] += len(piece["text"])
        if now:
            yield row()

    return chat.format_conversations(turns).mapInArrow(
        each, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, _table(spark, source_dir, "labels").filter(~held_out()))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.3).cast("int").alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth embedding with all others, in 1/256 steps."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    return topk.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document once 20-word passages that occur earlier are cut."""
    cut = substrings.remove_repeats(_table(spark, source_dir, "documents"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by links between SimHash fingerprints that differ in 3 bits at most."""
    found = simhash.near_duplicates(_table(spark, source_dir, "documents"), shingle=3, bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix takes of each document so that sources meet their target weights."""
    mix = mixing.mix_sources(_table(spark, source_dir, "documents"), weights=(5, 2, 1), share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the scores that show it."""
    return decontamination.find_benchmark_items(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their spans as text and as a digest.

    About half of the documents are scanned first. The scan of all of them then reads only texts that
    the ledger lacks.
    """
    docs = _table(spark, source_dir, "documents")
    _, ledger = secrets.scan_secrets(docs.filter(F.xxhash64("doc_id") < 0))
    found, _ = secrets.scan_secrets(docs, ledger)
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")
    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Embeddings of 64 components in 40 clusters, with the sums of squared distances."""
    vectors = _table(spark, source_dir, "embeddings").filter("size(embedding) = 64")
    found, centroids = clusters.cluster_vectors(vectors.select("vec_id", topk.quantized(F.col("embedding")).alias("vector")))
    sums = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(per_cluster), "cluster").select("vec_id", *found.columns[1:], *per_cluster.columns[1:])


def token_counts(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document by a lower-case vocabulary, from the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return tokens.count_tokens(_table(spark, source_dir, "documents"), f"{folder}/word_bpe_49k.json", limit=2048)


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document, from the folder that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align_tokens(_table(spark, source_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
