"""All stages of the corpus pipeline, one after another, over a small made-up corpus."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from dimforge.llm.jobs import SHARDS

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, copies int"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Folder, and what was planted: bad documents, near copies of good ones, and benchmark leaks."""
    draw = random.Random(12)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(900)]
    good = lambda n=0: " ".join(draw.choices(words, k=n or draw.randint(60, 160)))
    texts = {i: good() for i in range(400)}
    bad = {i: good().replace(" ", " | $ ") for i in range(400, 520)}
    items = [(i, f"{good(14)}? {good(12)}.") for i in range(20)]
    leaks = {600 + i: f"{good(30)} {items[i % 20][1]} {good(30)}" for i in range(40)}
    copies = {700 + i: texts[i] for i in range(50)}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t), "kept", i) for i, t in {**texts, **bad, **leaks, **copies}.items()]
    rows += [rows[5], rows[5], (None, texts[9] + " more " + good(), None, None, None, None, None), (800, None, None, None, None, None, None), (801, "", "en", "s1", 0, None, 2)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items + [(None, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, int(i < 400), 0) for i in range(520) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, rows, bad, leaks, copies


def test_each_stage_takes_effect_and_changes_no_column(spark, corpus):
    folder, rows, bad, leaks, copies = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [Counter(map(tuple, docs.collect()))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append(Counter(map(tuple, docs.collect())))
        assert kept[-1].keys() <= set(rows)  # no row is altered
    ids = [{r[0] for r in k} for k in kept]
    assert len(ids[1] & bad.keys()) <= 2 and len(ids[0] - bad.keys() - ids[1]) <= 8
    assert max(kept[2].values()) == 1  # repeated rows are one
    assert all((i in ids[2]) + (i - 700 in ids[2]) == 1 for i in copies if {i, i - 700} <= ids[1])
    assert ids[2] - ids[3] == ids[2] & leaks.keys()
    assert ids[4] <= ids[3] and 1 < max(kept[4].values()) <= 2
    shards = corpus_pipeline.shard(spark, docs, folder).collect()
    assert Counter(tuple(r)[:7] for r in shards) == kept[4]
    assert {r.shard for r in shards} == set(range(SHARDS))


def test_documents_that_share_a_hash_by_chance_both_stay(spark, corpus, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "five six seven eight"), (2, "five six seven eight")], "doc_id long, text string").selectExpr("*", "'a' as source")
    monkeypatch.setattr(corpus_pipeline.F, "xxhash64", lambda *_: corpus_pipeline.F.lit(7).cast("long"))
    near = lambda docs, **_: docs.selectExpr("doc_id", "doc_id as component_id")
    monkeypatch.setattr(corpus_pipeline.simhash, "near_duplicates", near)
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()} == {1, 2}


def test_near_duplicates_are_paired_without_a_broadcast(spark, corpus, monkeypatch):
    plans, search = [], corpus_pipeline.simhash.near_fingerprints

    def seen(prints, bits):
        pairs = search(prints, bits)
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return pairs

    monkeypatch.setattr(corpus_pipeline.simhash, "near_fingerprints", seen)
    corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(f"{corpus[0]}/documents.parquet"), corpus[0])
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_an_empty_corpus_goes_through(spark, corpus, tmp_path):
    folder = corpus[0]
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
