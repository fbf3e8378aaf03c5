"""Token counts, aligned tokens and clusters, each against a plain version."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dimforge.llm import alignment, clusters, jobs, tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")

# Made-up texts with control strings, odd white space and letters of many kinds.
ODD = [
    None, "", " ", "<|endoftext|>a</s><|startoftext|>", "ΣΑΣ Σ's İ ẞ don'T WE'LL 12345½", "é ́ 가", "▁x ▁▁",
    "\x00\x85　 x", " " * 30_000, "\U0001f468‍\U0001f469" * 30, "\U00010d50 Ɤ \U00016eb6", "ab" * 3000, "漢字かな" * 20, "1\n\n\t 2  ",
]


@pytest.fixture(scope="module")
def texts(docs):
    draw = random.Random(4)
    letter = lambda: chr(draw.choice([draw.randrange(32, 127), draw.randrange(0x80, 0x3000), draw.randrange(0xE000, 0x110000)]))
    rows = [r.text for r in docs.collect()] + ODD + ["".join(letter() for _ in range(40)) for _ in range(300)]
    return [(i, t) for i, t in enumerate(rows)] + [(None, "twice "), (3, "twice "), (3, "twice ")]


def test_token_counts_equal_the_tokenizers_own(spark, texts, no_docs, monkeypatch):
    path = f"{FOLDER}/word_bpe_49k.json"
    plain = Tokenizer.from_file(path)
    found = tokens.count_tokens(spark.createDataFrame(texts, "doc_id long, text string").withColumn("n_tokens", F.lit("x")), path, limit=100)
    want = Counter((i, len((t or "").encode()), n := len(plain.encode(t or "", add_special_tokens=False).ids), n > 100) for i, t in texts)
    assert Counter(map(tuple, found.collect())) == want
    assert tokens.count_tokens(no_docs, path).count() == 0
    # Cut into small slices, texts have the same tokens.
    monkeypatch.setattr(tokens, "SLICE_CHARS", 50)
    monkeypatch.setattr(tokens, "KEPT_CHARS", 200)
    with open(path, encoding="utf-8") as file:
        counts = tokens.TokenCounter(file.read()).counts(t for _, t in texts)
    assert counts.tolist() == [len(plain.encode(t or "", add_special_tokens=False).ids) for _, t in texts]


def _plain_alignment(texts):
    """Rows as ``align_tokens`` returns them, from every pair of tokens of a text."""
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    value = {c: n for n, c in enumerate(tokens.byte_letters())}
    bytes_a = lambda i: bytes(value[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    docs = []
    for _, text in texts:
        ids = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        pieces = [[bytes_a(i) for i in ids[0]], [bytes_b(i) for i in ids[1]]]
        if not text or any(b"".join(p) != f" {text}".encode() for p in pieces):
            docs.append(None)
            continue
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in pieces]
        groups, links, begin = [], Counter(), 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            inside = [[(i, e - len(x), e) for i, x, e in zip(*side) if begin < e <= end] for side in zip(ids, pieces, ends)]
            groups.append("|".join(",".join(str(i) for i, _, _ in side) for side in inside))
            links.update((i, j) for i, s, e in inside[0] for j, t, f in inside[1] if max(s, t) < min(e, f))
            begin = end
        docs.append((len(ids[0]), len(ids[1]), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    held = Counter(pair for d in docs if d for pair in d[3])
    most = {}
    for (i, _), n in held.items():
        most[i] = max(n, most.get(i, 0))
    rows = []
    for (doc_id, _), d in zip(texts, docs):
        if not d:
            rows.append((doc_id, 0, 0, 0, 0, 0, 0, ""))
            continue
        best = sum(n for p, n in d[3].items() if held[p] == most[p[0]])
        rows.append((doc_id, *d[:3], d[3].total(), best, sum(n * held[p] for p, n in d[3].items()), d[4]))
    return Counter(rows)


def test_aligned_tokens_equal_a_plain_alignment(spark, texts, no_docs):
    texts = [(i, t if t is None or len(t) < 5000 else t[:2500]) for i, t in texts]
    paths = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    table = spark.createDataFrame(texts, "doc_id long, text string").withColumn("bundle", F.lit("x"))
    assert Counter(map(tuple, alignment.align_tokens(table, *paths).collect())) == _plain_alignment(texts)
    assert alignment.align_tokens(no_docs, *paths).count() == 0


def test_long_texts_are_aligned_in_parts(monkeypatch):
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    texts = ["one two  three, four\n five " * 60, "x" * 3000 + " " * 20_000 + "y z", "fine words " * 40 + "▁ no " + "words " * 40, "short"]

    def row():
        bundle = alignment._Bundle(aligner)
        for i, text in enumerate(texts):
            bundle.add(i, text)
        return bundle.row().to_pylist()

    whole = row()
    monkeypatch.setattr(alignment, "SLICE_CHARS", 64)
    assert len(aligner.parts(texts[0])) > 10
    assert row() == whole
    assert [d["n_a"] > 0 for d in whole[0]["docs"]] == [True, True, False, True]


def _plain_clusters(rows, k, rounds):
    vectors = np.array([v for _, v in rows], np.int64)
    drawn = lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1])
    centroids = np.array([v for _, v in sorted(rows, key=drawn)[:k]], np.int64)
    distances = lambda: ((vectors[:, None] - centroids) ** 2).sum(2)
    for _ in range(rounds):
        own = distances().argmin(1)
        centroids = np.array([vectors[own == i].sum(0) // (own == i).sum() if (own == i).any() else c for i, c in enumerate(centroids)])
    return Counter(zip([i for i, _ in rows], distances().argmin(1).tolist(), distances().min(1).tolist())), centroids


@pytest.mark.parametrize("k, pivots", [(9, 9), (9, 3), (9, 1), (500, 40)])
def test_clusters_equal_plain_rounds(spark, k, pivots):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-40, 0, 7, draw.randrange(-300, 300)]) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(60)] + [(None, [0] * 5), (4, [1] * 5), (4, [1] * 5)]
    table = spark.createDataFrame(rows + [(5000, None)], "vec_id long, vector array<long>").withColumn("cluster", F.lit("x")).repartition(5)
    found, centroids = clusters.cluster_vectors(table, k, rounds=3, pivots=pivots)
    want, last = _plain_clusters(rows, k, 3)
    assert centroids.tolist() == last.tolist()
    assert Counter(map(tuple, found.collect())) == want


def test_clusters_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], "vec_id long, vector array<long>")
    assert {(r.cluster, r.distance) for r in clusters.cluster_vectors(table)[0].collect()} == {(0, 0)}
    assert clusters.cluster_vectors(table.limit(0))[0].count() == 0
    with pytest.raises(Exception, match="component is beyond"):
        clusters.cluster_vectors(table.withColumn("vector", F.array(F.lit(1 << 40), F.lit(0))))


def test_near_pivots_rule_centroids_out():
    vectors = np.random.default_rng(1).integers(-500, 500, (400, 16))
    centroids = vectors[:30]
    simplex = clusters.Simplex.of(centroids, 17)
    apexes = [simplex.apexes(simplex.distances(x)) for x in (vectors, centroids)]
    _, _, compared = clusters.nearest(vectors, apexes[0], centroids, apexes[1])
    assert compared < 400 * 30 / 5


def test_embedding_clusters_sum_up(spark, sf0001):
    rows = jobs.embedding_clusters(spark, sf0001).collect()
    assert sum(r.distance for r in rows) == rows[0].inertia
    assert len({(r.cluster, r.cluster_inertia, r.centroid_sha256) for r in rows}) == len({r.cluster for r in rows})
