"""Distributed operators against brute-force versions on small made-up rows."""

import datetime as dt
import random
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from dimforge.operators.asof import asof_lookup
from dimforge.operators.ordering import repeat_rows, with_index, with_next, with_ntile
from dimforge.sources.warehouse import Warehouse


def test_index_is_dense_and_follows_the_order(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(13)
    out = with_index(df, ["a", "b", "id"], "k", start=5).collect()
    assert sorted(r.k for r in out) == list(range(5, 505))
    ordered = [(r.a, r.b, r.id) for r in sorted(out, key=lambda r: r.k)]
    assert ordered == sorted(rows)


def test_index_does_not_depend_on_partitioning(spark):
    rows = [(i % 3, f"n{i % 11}", i) for i in range(300)]
    a = spark.createDataFrame(rows, "g int, s string, id int").repartition(2)
    b = spark.createDataFrame(list(reversed(rows)), "g int, s string, id int").repartition(9)
    ka = {r.id: r.k for r in with_index(a, ["s", "g", "id"], "k").collect()}
    kb = {r.id: r.k for r in with_index(b, ["s", "g", "id"], "k").collect()}
    assert ka == kb


def test_index_with_nulls_first_and_one_hot_key(spark):
    rows = [(None, i) for i in range(3)] + [(1, i) for i in range(3, 400)] + [(2, 400)]
    df = spark.createDataFrame(rows, "g int, id int")
    out = sorted(with_index(df, ["g", "id"], "k").collect(), key=lambda r: r.k)
    assert [r.id for r in out] == list(range(401))


def test_ntile_matches_sql(spark):
    for n, k in [(23, 10), (7, 190), (100, 3), (5, 5)]:
        df = spark.createDataFrame([(i,) for i in range(n)], "id int")
        mine = {r.id: r.t for r in with_ntile(df, ["id"], k, "t").collect()}
        sql = {r.id: r.t for r in df.select("id", F.ntile(k).over(Window.orderBy("id")).alias("t")).collect()}
        assert mine == sql


def test_next_matches_lead(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 5), rnd.randint(0, 1000), i) for i in range(400)]
    rows += [(1, t, 1000 + t) for t in range(300)]  # one key holds most rows
    df = spark.createDataFrame(rows, "k int, t int, id int")
    mine = {r.id: r.nxt for r in with_next(df, ["k"], ["t", "id"], "t", "nxt").collect()}
    lead = {
        r.id: r.nxt
        for r in df.select("id", F.lead("t").over(Window.partitionBy("k").orderBy("t", "id")).alias("nxt")).collect()
    }
    assert mine == lead


def test_asof_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 1, 1)
    versions = []
    for key in range(1, 6):
        for v in range(rnd.randint(0, 6)):
            versions.append((key, base + dt.timedelta(days=rnd.randint(0, 60)), f"{key}-{v}"))
    versions += [(1, base + dt.timedelta(hours=h), f"hot-{h}") for h in range(0, 1400, 7)]
    lines = [(i, rnd.choice([1, 2, 3, 4, 5, 6, None]), base + dt.timedelta(hours=rnd.randint(-48, 1500)))
             for i in range(500)]
    left = spark.createDataFrame(lines, "line int, k int, t timestamp_ntz")
    right = spark.createDataFrame(versions, "k int, vf timestamp_ntz, label string")
    got = {r.line: r.m_label for r in asof_lookup(left, right, "k", "t", "k", "vf", ["label"], "m_").collect()}

    def brute(k, t):
        cands = [(vf, i, lab) for i, (kk, vf, lab) in enumerate(versions) if kk == k and k is not None and vf <= t]
        if not cands:
            return None
        best_t = max(c[0] for c in cands)
        labels = {c[2] for c in cands if c[0] == best_t}
        return labels

    for line, k, t in lines:
        want = brute(k, t)
        if want is None:
            assert got[line] is None, line
        else:
            assert got[line] in want, line


def test_repeat_rows(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None), ("d", 10001)], "x string, n int")
    counts = {r.x: r.c for r in repeat_rows(df, "n", chunk=1000).groupBy("x").agg(F.count("*").alias("c")).collect()}
    assert counts == {"a": 3, "d": 10001}


def test_hot_key_is_spread_over_tasks(spark):
    # One key holds a third of the rows; range partitioning must split it across partitions.
    rows = [(0, i) for i in range(3000)] + [(k, i) for k in range(1, 3001) for i in range(2)]
    df = spark.createDataFrame(rows, "k int, i int").repartition(8)
    # At this tiny size adaptive execution would merge all partitions into one; keep them apart.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = with_index(df, ["k", "i"], "n")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = (
        out.filter(F.col("k") == 0)
        .select(F.spark_partition_id().alias("p"))
        .distinct()
        .count()
    )
    assert parts > 1
    ranks = sorted(r.n for r in out.select("n").collect())
    assert ranks == list(range(1, len(rows) + 1))
    first_hot = out.filter(F.col("k") == 0).agg(F.min("n"), F.max("n")).first()
    assert (first_hot[0], first_hot[1]) == (1, 3000)


def test_asof_under_a_union_with_many_partitions(spark):
    rng = random.Random(5)
    left = [(i, rng.randrange(40), dt.datetime(2020, 1, 1) + dt.timedelta(hours=rng.randrange(2000))) for i in range(600)]
    right = sorted({(rng.randrange(40), rng.randrange(2000)) for _ in range(300)})
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        changes = spark.createDataFrame(left, "line int, k int, t timestamp_ntz")
        versions = spark.createDataFrame(
            [(k, dt.datetime(2020, 1, 1) + dt.timedelta(hours=h), f"{k}/{h}") for k, h in right],
            "k int, vf timestamp_ntz, label string",
        )
        found = asof_lookup(changes, versions, "k", "t", "k", "vf", ["label"], "m_")
        rows = found.limit(0).union(found).union(found.filter("false")).collect()
        other = spark.createDataFrame([], found.schema).repartition(3).union(found).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = {}
    for line, k, t in left:
        hours = (t - dt.datetime(2020, 1, 1)) // dt.timedelta(hours=1)
        earlier = [h for key, h in right if key == k and h <= hours]
        want[line] = f"{k}/{max(earlier)}" if earlier else None
    assert {r.line: r.m_label for r in rows} == want
    assert {r.line: r.m_label for r in other} == want


def test_partitions_written_by_successive_sessions_stay_current(spark, tmp_path):
    rows = lambda n: spark.range(n).selectExpr("id", "'a' as part")
    for n in range(1, 6):
        wh = Warehouse(spark, str(tmp_path / "wh"))  # reads the catalog anew
        wh.commit_versions(wh.write_partitions("fact/a", rows(n), "part", ["a"], nonempty={"a"}))
        assert Warehouse(spark, str(tmp_path / "wh")).read_partitions("fact/a", rows(1).schema).count() == n


def test_files_follow_the_partitions_and_not_the_tasks(spark, tmp_path):
    rows = spark.range(0, 300, numPartitions=12).select("id", (F.col("id") % 3).cast("string").alias("month"))
    written = Warehouse(spark, str(tmp_path)).write_partitions("fact/rows", rows, "month", ["0", "1", "2"], nonempty={"0", "1", "2"})
    assert [len(list(Path(path).glob("*.parquet"))) for _, _, path in written] == [1, 1, 1]
    assert spark.read.parquet(*(path for _, _, path in written)).count() == 300
