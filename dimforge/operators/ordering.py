"""Ordered, skew-safe numbering of rows: surrogate keys, tiles, next-row lookups, row repetition.

A global ``row_number() OVER (ORDER BY ...)`` runs in a single task (Spark plans it with
``Exchange SinglePartition``).  Here rows are range-partitioned on a total order instead, which
spreads even one very hot key over many tasks, and each partition's rows are numbered locally and
shifted by the row count of the partitions before it.  Only one count per partition reaches the
driver.  The sorted rows are checkpointed first, so the counts and the numbered rows see the very
same partition boundaries even if an executor is lost and work is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.session import checkpoint_dir

ColumnLike = str | Column

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row position in its low 33 bits


def _cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_index(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "idx",
    start: int | Column = 1,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ascending, nulls first by default).

    ``order`` should be a total order (end it with a unique column) so that keys are reproducible.
    ``start`` may be a literal or a one-value Column expression such as a stored maximum + 1.
    """
    checkpoint_dir(df.sparkSession)
    keys = _cols(order)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    frozen = sorted_df.checkpoint(eager=True)
    counts = (
        frozen.groupBy(F.spark_partition_id().alias("p"))
        .count()
        .collect()
    )
    per_part = {r["p"]: r["count"] for r in counts}
    n_parts = max(per_part) + 1 if per_part else 1
    offsets, running = [], 0
    for p in range(n_parts):
        offsets.append(running)
        running += per_part.get(p, 0)
    offsets = offsets or [0]
    first = F.lit(start) if not isinstance(start, Column) else start
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    offset = F.element_at(F.lit(offsets), pid + 1)
    return frozen.withColumn(name, (offset + local + first).cast("long"))


def ntile_from_index(index: Column, n: Column | int, k: Column | int) -> Column:
    """Tile number 1..k of the row ranked ``index`` (1-based) among ``n`` rows.

    The first ``n mod k`` tiles hold one row more than the others; with ``n < k`` tiles
    1..n hold one row each.  Equal to SQL ``NTILE(k)`` over the same order.
    """
    n = F.lit(n) if isinstance(n, int) else n
    k = F.lit(k) if isinstance(k, int) else k
    q = F.floor(n / k).cast("long")
    m = (n % k).cast("long")
    big = m * (q + 1)
    first_part = F.floor((index - 1) / (q + 1)) + 1
    second_part = m + F.floor((index - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(index <= big, first_part).otherwise(second_part).cast("int")


def with_ntile(
    df: DataFrame, order: Sequence[ColumnLike], k: int, name: str = "tile"
) -> DataFrame:
    """Add ``name``: NTILE(k) over ``order`` without a single-partition window."""
    rank_col = f"__{name}_rank"
    indexed = with_index(df, order, rank_col)
    n = indexed.count()
    return indexed.withColumn(name, ntile_from_index(F.col(rank_col), n, k)).drop(rank_col)


def with_next(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnLike],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name`` = ``value`` of the next row of the same ``key`` in ``order`` (null for the last).

    Equivalent to ``lead(value) OVER (PARTITION BY key ORDER BY order)`` but skew-safe: rows are
    numbered globally over (key, order) and each row is joined to the row numbered one higher, an
    equi-join on a unique number, so one very large key never lands in a single task.
    """
    idx = f"__{name}_idx"
    indexed = with_index(df, [*key, *order], idx)
    nxt = indexed.select(
        (F.col(idx) - 1).alias(idx),
        *[F.col(k).alias(f"__{name}_k{i}") for i, k in enumerate(key)],
        F.col(value).alias(f"__{name}_v"),
    )
    joined = indexed.join(nxt, idx, "left")
    same = F.lit(True)
    for i, k in enumerate(key):
        same = same & F.col(k).eqNullSafe(F.col(f"__{name}_k{i}"))
    out = joined.withColumn(name, F.when(same, F.col(f"__{name}_v")))
    return out.drop(idx, f"__{name}_v", *[f"__{name}_k{i}" for i in range(len(key))])


def repeat_rows(df: DataFrame, times: str, chunk: int = 4096) -> DataFrame:
    """Emit each row ``times`` times (0 or null emits none), spreading large counts over tasks.

    A row with a huge count is first cut into chunks of at most ``chunk`` copies; the chunk rows
    are redistributed by hash before they are expanded, so no single task emits a hot row's copies.
    """
    n = F.coalesce(F.col(times), F.lit(0)).cast("long")
    chunks = F.floor((n + (chunk - 1)) / chunk).cast("long")
    with_chunks = df.filter(n > 0).withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1))
    )
    sized = with_chunks.withColumn(
        "__copies", F.least(F.lit(chunk).cast("long"), n - F.col("__chunk") * chunk)
    )
    spread = sized.repartition(F.xxhash64(*[F.col(c) for c in df.columns], F.col("__chunk")))
    return spread.withColumn(
        "__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))
    ).drop("__chunk", "__copies", "__copy")
