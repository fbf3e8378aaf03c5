"""Find what tables don't declare: references between columns, keys, and columns that determine others."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.session import checkpoint_dir


def find_references(tables: dict[str, DataFrame], missing_percent: int = 1) -> DataFrame:
    """Pairs of bigint or string columns in which nearly all of the child's values occur in the parent.

    Returns child and parent (``table.column``), child_rows, missing_rows, used_values and parent_values.
    At most ``missing_percent`` of the child's non-null rows have a value that the parent lacks.

    Each table is read once. An inverted index says which columns hold each value; then values held by the
    same columns are summed up, which leaves a few rows for each such set. Pairs are formed only there, so
    their number follows the columns and not the data, and a value that fills a column is one entry.
    """
    names, cells = [], None
    for table, df in tables.items():
        own = [(f"{table}.{c}", c, kind) for c, kind in df.dtypes if kind in ("bigint", "string")]
        parts = [
            F.struct(F.lit(len(names) + i).alias("column"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("value"))
            for i, (_, c, kind) in enumerate(own)
        ]
        names += [name for name, _, _ in own]
        if own:
            found = df.select(F.inline(F.array(*parts))).filter("value is not null")
            cells = found if cells is None else cells.unionByName(found)
    if cells is None:
        raise ValueError("no table has a bigint or string column")
    checkpoint_dir(cells.sparkSession)
    counted = cells.groupBy("kind", "value", "column").agg(F.count(F.lit(1)).alias("rows"))
    index = counted.groupBy("kind", "value").agg(F.array_sort(F.collect_list(F.struct("column", "rows"))).alias("held"))
    sets = (
        index.select(F.col("held.column").alias("holders"), F.inline("held"))
        .groupBy("holders", "column").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("vals"))
        .checkpoint(eager=True)
    )
    totals = sets.groupBy("column").agg(F.sum("rows").alias("child_rows"), F.sum("vals").alias("parent_values"))
    pairs = (
        sets.select(F.col("column").alias("child"), "rows", "vals", F.explode("holders").alias("parent")).filter("child <> parent")
        .groupBy("child", "parent").agg(F.sum("rows").alias("found_rows"), F.sum("vals").alias("used_values"))
        .join(totals.select(F.col("column").alias("child"), "child_rows"), "child")
        .join(totals.select(F.col("column").alias("parent"), "parent_values"), "parent")
        .withColumn("missing_rows", F.col("child_rows") - F.col("found_rows"))
        .filter(F.col("missing_rows") * 100 <= F.col("child_rows") * missing_percent)
    )
    name = lambda c: F.element_at(F.array(*map(F.lit, names)), F.col(c) + 1).alias(c)
    return pairs.select(name("child"), name("parent"), "child_rows", "missing_rows", "used_values", "parent_values")


class _Search:
    """The minimal sets of columns that no pair of rows seen so far rules out; sets are bit masks.

    The dependent after the last column is the row itself, so what determines it is a key.
    """

    def __init__(self, columns: list[str]):
        self.columns = columns
        self.determinants: dict[int, set[int]] = {i: {0} for i in range(len(columns) + 1)}

    def learn(self, alike: int) -> None:
        """Two rows are equal in just the columns ``alike``, which thus determine no other column."""
        others = [i for i in range(len(self.columns)) if not alike >> i & 1]
        if not others:  # copies of one row
            return
        for column in [*others, len(self.columns)]:
            found = self.determinants[column]
            wrong = {d for d in found if d & alike == d}
            found -= wrong
            for larger in sorted({d | 1 << i for d in wrong for i in others if i != column}, key=int.bit_count):
                if not any(d & larger == d for d in found):
                    found.add(larger)

    def names(self, columns: int) -> str:
        return ",".join(c for i, c in enumerate(self.columns) if columns >> i & 1)


def find_dependencies(tables: dict[str, DataFrame]) -> DataFrame:
    """Minimal keys of each table, and minimal sets of columns that determine another one.

    Returns table_name, determinant (column names in table order, joined by commas) and dependent, which
    is null for a key. Tables count as their distinct rows, and nulls equal each other.

    Two rows that are equal in some columns and differ in others prove that the former don't determine the
    latter. Each such pair rules out many sets at once. The sets left are checked for pairs against them, first
    in shares of their classes and at last on every row, until none is found. So only what holds, and
    little else, is ever shuffled for a whole table. The tables are read once or twice for each check.
    """
    spark = next(iter(tables.values())).sparkSession
    searches = {t: _Search(df.columns) for t, df in tables.items()}
    for table, alike in _first_pairs(tables):
        searches[table].learn(alike)
    held = {share: set() for share in (64, 8, 1)}  # what no pair contradicts in one of so many classes
    for seed in count(step=2):
        left = {(t, d, i) for t, s in searches.items() for i in range(len(s.columns)) for d in s.determinants[i]}
        share = next((share for share in held if left - held[share]), None)
        if share is None:
            break
        dependents: dict[tuple[str, int], int] = {}
        for table, determinant, i in left - held[share]:
            dependents[table, determinant] = dependents.get((table, determinant), 0) | 1 << i
        wrong, pairs = _contradictions(tables, dependents, share, seed)
        held[share] |= {(t, d, i) for t, d, i in left - held[share] if (t, d) not in wrong}
        for table, alike in pairs:
            searches[table].learn(alike)
    rows = [(t, s.names(d), c) for t, s in searches.items() for i, c in enumerate([*s.columns, None]) for d in s.determinants[i]]
    return spark.createDataFrame(rows, "table_name string, determinant string, dependent string")


def _hashes(df: DataFrame, seed: int, name: str) -> list[Column]:
    """One hash for each column; hashes skip nulls, so each value comes with whether it is there."""
    return [F.xxhash64(F.lit(seed), F.col(c), F.col(c).isNull()).alias(f"{name}{i}") for i, c in enumerate(df.columns)]


def _bits(equal: list[Column]) -> Column:
    return sum((F.when(e, F.lit(1 << i)).otherwise(0) for i, e in enumerate(equal)), F.lit(0).cast("long")).alias("alike")


def _first_pairs(tables: dict[str, DataFrame], rows: int = 500) -> set[tuple[str, int]]:
    """In which columns the first rows of each table equal each other: this rules out most sets of few values."""
    found = []
    for table, df in tables.items():
        some, others = (df.limit(rows).select(*_hashes(df, 0, name)) for name in "ab")
        alike = _bits([F.col(f"a{i}") == F.col(f"b{i}") for i in range(len(df.columns))])
        found.append(some.crossJoin(others).select(F.lit(table).alias("table"), alike).distinct())
    return {tuple(r) for r in reduce(DataFrame.unionByName, found).collect()}


def _contradictions(
    tables: dict[str, DataFrame], dependents: dict[tuple[str, int], int], share: int, seed: int, examples: int = 50
) -> tuple[set[tuple[str, int]], set[tuple[str, int]]]:
    """Which sets of columns don't determine their dependents, and in which columns pairs that show it are equal.

    Looks at one in ``share`` of each set's classes, whole. Two classes may share a hash, so a set can be
    called wrong by mistake. The pair then shows no contradiction, and the next check has another seed.
    """
    sets, width = list(dependents), max(len(df.columns) for df in tables.values())

    def classes(chosen: set[int], with_rows: bool) -> DataFrame:
        found = []
        for table, df in tables.items():
            pick = lambda columns: (F.col(f"h{i}") for i in range(len(df.columns)) if columns >> i & 1)
            parts = [
                F.struct(F.lit(n).alias("set"), F.xxhash64(F.lit(0), *pick(sets[n][1])).alias("class"), F.xxhash64(F.lit(0), *pick(dependents[sets[n]])).alias("value"))
                for n in sorted(chosen) if sets[n][0] == table
            ]
            if parts:
                row = [F.col(f"r{i}") if i < len(df.columns) else F.lit(None).cast("long").alias(f"r{i}") for i in range(width)] if with_rows else []
                hashed = df.select(*_hashes(df, seed, "h"), *(_hashes(df, seed + 1, "r") if with_rows else []))
                found.append(hashed.select(*row, F.inline(F.array(*parts))).filter(F.col("class") % share == 0))
        return reduce(DataFrame.unionByName, found)

    mixed = classes(set(range(len(sets))), False).groupBy("set", "class").agg(F.min("value").alias("low"), F.max("value").alias("high")).filter("low < high")
    first = F.row_number().over(Window.partitionBy("set").orderBy("class"))
    shown = mixed.withColumn("n", first).filter(F.col("n") <= examples).drop("n").collect()
    if not shown:
        return set(), set()
    wrong = {r["set"] for r in shown}
    chosen = F.broadcast(mixed.sparkSession.createDataFrame(shown, mixed.schema))
    # Two rows are left of each class, one for each value.
    pairs = (
        classes(wrong, True).join(chosen, ["set", "class"]).filter("value in (low, high)")
        .dropDuplicates(["set", "class", "value"])
        .groupBy("set", "class").agg(*(F.min(f"r{i}").alias(f"a{i}") for i in range(width)), *(F.max(f"r{i}").alias(f"b{i}") for i in range(width)))
        .select("set", _bits([F.col(f"a{i}") == F.col(f"b{i}") for i in range(width)])).distinct()
    )
    return {sets[n] for n in wrong}, {(sets[r["set"]][0], r["alike"]) for r in pairs.collect()}
