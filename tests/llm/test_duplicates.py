"""Repeated passages, near duplicates, components and benchmark items against brute force."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from corpora import words_of
from dimforge.llm.components import connected_components
from dimforge.llm.decontamination import ItemIndex, _hashed, find_benchmark_items, item_statistics
from dimforge.llm.simhash import near_duplicates, near_fingerprints
from dimforge.llm.substrings import _paths, crowded_anchors, remove_repeats, repeated_spans
from dimforge.llm.words import pieces


def test_repeats_match_brute_force(docs, no_docs, rows):
    got = {}
    for r in remove_repeats(docs, window=20).collect():
        assert got.setdefault((r.doc_id, r.n_words, r.n_removed, r.text), 0) >= 0
        got[r.doc_id, r.n_words, r.n_removed, r.text] += 1
    seen, want = {}, {}
    for i, text in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None)):
        words, cut = words_of(text), set()
        for at in range(len(words) - 19):
            if seen.setdefault(tuple(words[at : at + 20]), (i, at)) != (i, at):
                cut.update(range(at, at + 20))
        kept = " ".join(w for n, w in enumerate(words) if n not in cut)
        want[i, len(words), len(cut), kept] = sum(r[:2] == (i, text) for r in rows)
    assert got == want
    assert remove_repeats(no_docs).count() == 0


def test_a_common_line_does_not_gather_in_one_group(spark):
    draw = random.Random(3)
    words = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    line, passage = words(9), words(30)
    rows = [(i, 0, f"{words(20)} {line} {words(20)} {passage if i % 50 == 0 else ''}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, version long, text string").repartition(3)
    crowded = crowded_anchors(docs, 20, 8, crowd=100)
    assert 0 < len(crowded) <= 2
    edges = Counter()
    for batch in _paths([pa.table(list(zip(*rows)), ["doc_id", "version", "text"]).to_batches()[0]], 20, 8, crowded):
        for anchor, size, fresh in zip(batch["anchor"].to_pylist(), batch["size"].to_pylist(), batch["edges"].is_valid().to_pylist()):
            edges[anchor] += size * fresh
    assert max(edges.values()) < 40
    windows = lambda spans: {(r.doc_id, r.start + n) for r in spans.collect() for n in range(r.size)}
    found = windows(repeated_spans(docs, crowd=100))
    assert found == windows(repeated_spans(docs)) == {(i, 49 + n) for i in range(50, 400, 50) for n in range(11)}


def _print_of(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, no_docs, rows):
    prints = [_print_of(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    want = sorted(((r[0], p, least[g]) for r, p, g in zip(rows, prints, group)), key=str)
    got = [(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == want
    assert near_duplicates(no_docs).count() == 0


def test_all_near_fingerprints_are_found(spark):
    draw = random.Random(2)
    values = {draw.getrandbits(64) for _ in range(40)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in draw.sample(range(64), n)) for n in (1, 2, 3, 4, 5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for bits in (1, 3, 5):
        got = {(r.a, r.b) for r in near_fingerprints(table, bits).collect()}
        assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= bits}


def test_the_spread_out_keys_of_fingerprints_are_not_broadcast(spark):
    table = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = near_fingerprints(table, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_near_duplicates_are_not_broadcast(spark):
    table = spark.range(20).selectExpr("id as doc_id", "concat('made up text number ', id) as text")
    plan = near_duplicates(table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1100)] + [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [list(range(201)), list(range(1000, 1100)), list(range(2000, 2009))]


def test_benchmark_items_are_found_whole_and_edited(spark, no_docs):
    draw = random.Random(4)
    common = [f"c{i}" for i in range(30)]
    text = lambda n: " ".join(draw.choice(common) if draw.random() < 0.5 else f"r{draw.randrange(3000)}" for _ in range(n))
    items = [(i, text(draw.randint(12, 60))) for i in range(80)] + [(80, "Is it so? Yes it is so."), (81, None), (82, "...")]
    docs, want = [], set()
    for i in range(150):
        body = [text(draw.randint(0, 400))]
        if i % 3 == 0:
            item, words = i % 81, items[i % 81][1].split()
            if i % 2 and len(words) > 20:
                words[3] = "changed"
            body += [" ".join(words).upper().replace(" ", ",\n"), text(50)]
            want.add((i, item))
        docs.append((i, " ".join(body), None, None, None, None))
    docs += [(None, items[5][1], None, None, None, None), (900, None, None, None, None, None), (901, "", None, None, None, None)]
    want.add((None, 5))
    table, bench = spark.createDataFrame(docs, no_docs.schema), spark.createDataFrame(items, "item_id long, text string")
    for size in (8 << 20, 4000):
        assert {(r.doc_id, r.item_id) for r in find_benchmark_items(table, bench, index_bytes=size).collect()} == want
    assert find_benchmark_items(no_docs, bench).count() == 0 == find_benchmark_items(table, bench.limit(0)).count()


def _plain_scores(docs, items, least):
    """(doc_id, item_id) -> best score of a passage, with plain BM25 over all items."""
    split = lambda text: re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", text.lower())
    items = [(i, split(t)) for i, t in items]
    held, mean = Counter(w for _, t in items for w in set(t)), sum(len(t) for _, t in items) / len(items)
    idf = {w: math.log(1 + (len(items) - n + 0.5) / (n + 0.5)) for w, n in held.items()}
    longest, found = max(len(t) for _, t in items), {}
    for doc_id, text in docs:
        words = split(text)
        for low in range(0, len(words), longest):
            passage = set(words[low : low + 2 * longest])
            for i, item in items:
                impact = {w: idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, n in Counter(item).items()}
                score = sum(x for w, x in impact.items() if w in passage) / sum(impact.values())
                if score >= least:
                    found[doc_id, i] = max(score, found.get((doc_id, i), 0))
    return found


def test_benchmark_scores_do_not_depend_on_parts_or_slices(spark, monkeypatch):
    draw = random.Random(8)
    text = lambda n: " ".join(f"w{int(draw.paretovariate(0.4)) % 700}" for _ in range(n))
    items = [(i if i else None, text(draw.randint(6, 40))) for i in range(120)]
    docs = [(i, text(draw.randint(0, 300)) + ", " + items[i][1] + " " + text(60)) for i in range(60)] + [(99, text(4000) + items[3][1] + "\n" + text(2000))]
    want = _plain_scores(docs, items, 0.45)
    assert len(want) > 70
    table, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for size in (8 << 20, 1000):
        got = {(r.doc_id, r.item_id): r.score for r in find_benchmark_items(table, bench, least=0.45, overlap=0, index_bytes=size).collect()}
        assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    # The same with long texts in pieces.
    statistics, held = item_statistics(bench)
    index = ItemIndex(items, statistics, {r.word % (1 << 64): r.held for r in held.collect()}, 0.45)
    column = pa.array([t for _, t in docs])
    whole = index.matches(column, 0)
    monkeypatch.setattr(pieces, "__defaults__", (*pieces.__defaults__[:-1], 500))
    monkeypatch.setattr(_hashed, "__defaults__", (1, 500))
    assert index.matches(column, 0) == whole and len(whole) == len(want)


def test_pieces_of_long_texts_hold_every_run_once():
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab \n", k=draw.choice([0, 5, 400, 3000]))) for _ in range(40)] + ["x" * 900 + " y"]
    for width, step in ((1, 1), (5, 1), (6, 3)):
        runs = lambda words, fresh: [tuple(words[i : i + width]) for i in range(0, fresh, step)]
        found = {}
        for rows, fresh, words in pieces(pa.array(texts), width, step, size=100):
            own = [words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
            for row, n, a, b in zip(rows.tolist(), fresh.tolist(), words.first, words.first[1:]):
                found.setdefault(row, []).extend(runs(own[a:b], n))
        assert {r: f for r, f in found.items() if f} == {r: runs(t.split(), len(t.split())) for r, t in enumerate(texts) if t.split()}
