"""References, keys and dependencies that tables don't declare, against brute force on small tables."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from dimforge.operators import profiling
from dimforge.operators.profiling import find_dependencies, find_references


def test_references_match_brute_force(spark):
    draw = random.Random(1)
    a = [(i, draw.choice(["x", "y", "Y ", None]), None) for i in range(1, 40)] * 2
    b = [(draw.choice([*range(1, 12), None]), str(draw.randrange(5)), 7 if i == 3 else draw.randrange(1, 40), "x") for i in range(300)]
    b += [(99, "1", 1, "y")] * 2
    tables = {"a": spark.createDataFrame(a, "id long, name string, none string"), "b": spark.createDataFrame(b, "a_id long, digit string, other long, letter string")}
    cells = {f"{t}.{c}": (k, [r[c] for r in df.collect() if r[c] is not None]) for t, df in tables.items() for c, k in df.dtypes}
    for percent in (0, 1, 40):
        want = set()
        for child, (kind, values) in cells.items():
            for parent, (other, held) in cells.items():
                missing = sum(v not in set(held) for v in values)
                if child != parent and kind == other and values and missing * 100 <= percent * len(values):
                    want.add((child, parent, len(values), missing, len(set(values) & set(held)), len(set(held))))
        assert {tuple(r) for r in find_references(tables, percent).collect()} == want


def _plain(table, columns, rows):
    """Minimal keys and determinants, from all pairs of rows."""
    rows, found = list(set(rows)), set()
    part = lambda r, some: tuple(r[i] for i in some)
    for target in [None, *range(len(columns))]:
        minimal = []
        for size in range(len(columns) + 1):
            for some in combinations([i for i in range(len(columns)) if i != target], size):
                if any(set(m) <= set(some) for m in minimal):
                    continue
                if len({part(r, some) for r in rows}) == len(rows if target is None else {part(r, (*some, target)) for r in rows}):
                    minimal.append(some)
        found |= {(table, ",".join(columns[i] for i in some), None if target is None else columns[target]) for some in minimal}
    return found


def test_dependencies_match_brute_force(spark):
    draw = random.Random(2)
    rows = lambda n, *sizes: [tuple(draw.choice([None, *range(s)]) for s in sizes) for _ in range(n)]
    samples = {f"t{i}": rows(n, *sizes) for i, (n, sizes) in enumerate([(12, (3, 3, 3, 3)), (30, (9, 2, 5, 1, 3)), (40, (3, 3, 4, 2, 9, 2)), (1, (3, 3)), (0, (2, 2))])}
    samples["derived"] = [(a, b, (a or 0) % 2, (a or 0) + (b or 0), 5) for a, b in rows(50, 8, 8)] * 2
    tables = {t: spark.createDataFrame(r, ", ".join(f"c{i} long" for i in range({"t3": 2, "t4": 2}.get(t) or len(r[0])))) for t, r in samples.items()}
    found = find_dependencies(tables).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == set().union(*(_plain(t, tables[t].columns, r) for t, r in samples.items()))


def test_determinant_may_hold_a_column_that_its_dependent_determines(spark):
    # The id determines both names, which together determine the id; no set of these three is a key.
    rows = [(3 * a + b, a, b, n) for a in range(3) for b in range(3) for n in range(2)]
    found = find_dependencies({"t": spark.createDataFrame(rows, "id long, first long, last long, n long")}).collect()
    assert {tuple(r) for r in found} == _plain("t", ["id", "first", "last", "n"], rows)
    assert ("t", "first,last", "id") in {tuple(r) for r in found}


def test_only_what_may_hold_is_checked_on_every_row(spark, monkeypatch):
    whole, check = [], profiling._contradictions

    def noted(tables, dependents, share, seed):
        whole.extend(dependents if share == 1 else [])
        return check(tables, dependents, share, seed)

    monkeypatch.setattr(profiling, "_contradictions", noted)
    columns = [((F.col("id") * p) % 1009 % 7).alias(f"c{p}") for p in (3, 5, 11, 17, 23, 31)]
    found = find_dependencies({"t": spark.range(3000).select("id", *columns)}).collect()
    assert ("t", "id", None) in {tuple(r) for r in found}
    assert len(whole) <= 2 * len({r["determinant"] for r in found})
