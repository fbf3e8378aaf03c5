"""Sharding and mixing: every record is kept and the stated balance holds."""

from collections import Counter, defaultdict

from corpora import words_of
from dimforge.llm.mixing import mix_sources
from dimforge.llm.sharding import write_shards


def test_shards_are_even_complete_and_repeatable(docs, no_docs, rows):
    first, second = (write_shards(docs.repartition(n), 7, bucket_bytes=20_000).collect() for n in (3, 8))
    assert Counter((r.doc_id, r.text, r.source) for r in first) == Counter(r[:3] for r in rows)
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in first} == {(r.doc_id, r.text, r.shard, r.slot) for r in second}
    slots = defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 7
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = [r.doc_id for r in sorted(first, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert sum(a < b for a, b in zip(ids, ids[1:])) < 0.7 * len(ids)
    assert write_shards(no_docs, 7).count() == 0


def test_mix_meets_its_targets(spark, docs, no_docs, rows):
    many = [(i, "w " * (i * i % 90), f"s{i % 5}", None, None, None) for i in range(1500)]
    for table, source in ((docs, rows), (spark.createDataFrame(many, docs.schema), many)):
        mix = mix_sources(table, weights=(5, 2, 1), share=1.5).collect()
        assert Counter((r.doc_id, r["size"], r.source) for r in mix) == Counter((i, len(words_of(t)), s) for i, t, s, *_ in source)
        sizes, taken = Counter(), Counter()
        for r in mix:
            assert r.copies in (0, 1, 2)
            sizes[r.source] += r["size"]
            taken[r.source] += r["size"] * r.copies
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
        low, high = 0.0, 1e9  # the level at which weight * level, cut at twice the size, adds up
        for _ in range(200):
            level = (low + high) / 2
            low, high = (level, high) if sum(min(2 * sizes[s], weight[s] * level) for s in order) < 1.5 * sum(sizes.values()) else (low, level)
        for r in mix:
            assert abs(r.target - min(2 * sizes[r.source], weight[r.source] * high)) < 1e-3 * max(1, r.target)
            assert r.source_size == sizes[r.source]
    assert all(abs(taken[r.source] - r.target) <= 0.02 * r.target + 1 for r in mix)
    assert mix_sources(no_docs).count() == 0
