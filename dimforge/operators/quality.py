"""Data-quality checks that replace the database's declared constraints.

Each check returns its violations as a DataFrame (empty means the constraint holds).  They are
plain aggregates and anti-joins, so they run distributed and in one pass per table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import date_lit
from dimforge.functions.text import stored_length


def _union(frames: Iterable[DataFrame], schema: T.StructType, spark) -> DataFrame:
    frames = list(frames)
    if not frames:
        return spark.createDataFrame([], schema)
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by more than one row, and null keys (one row per table, key null)."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("key_value", T.LongType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    frames = []
    spark = None
    for name, (df, key) in tables.items():
        spark = df.sparkSession
        counted = df.groupBy(F.col(key).cast("bigint").alias("key_value")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        frames.append(
            counted.filter(F.col("key_value").isNull() | (F.col("row_count") > 1)).select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
        )
    return _union(frames, schema, spark)


@dataclass(frozen=True)
class Reference:
    """``child.child_column`` must name a ``parent.parent_column`` value (nulls are allowed)."""

    child_name: str
    child: DataFrame
    child_column: str
    parent: DataFrame
    parent_column: str


def reference_violations(refs: Sequence[Reference]) -> DataFrame:
    """Distinct non-null child values with no parent row, with the number of child rows."""
    schema = T.StructType(
        [
            T.StructField("child", T.StringType()),
            T.StructField("child_value", T.LongType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    frames = []
    spark = None
    for r in refs:
        spark = r.child.sparkSession
        # Count per child value first: the anti-join then sees one row per value, not per row.
        values = (
            r.child.filter(F.col(r.child_column).isNotNull())
            .groupBy(F.col(r.child_column).cast("bigint").alias("child_value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parents = r.parent.select(F.col(r.parent_column).cast("bigint").alias("child_value"))
        frames.append(
            values.join(parents.distinct(), "child_value", "left_anti").select(
                F.lit(r.child_name).alias("child"), "child_value", "row_count"
            )
        )
    return _union(frames, schema, spark)


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def foreign_key_violations(
    fact: DataFrame, dims: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Fact key values that are null or missing from their dimension, with their fact-row counts."""
    schema = T.StructType(
        [
            T.StructField("fact_column", T.StringType()),
            T.StructField("key_value", T.StringType()),
            T.StructField("fact_rows", T.LongType()),
        ]
    )
    # One pass: each row gives its keys as (column, value), so the fact is read and shuffled once.
    text = lambda df, c: _as_text(F.col(c), df.schema[c].dataType).alias("key_value")
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("fact_column"), text(fact, c)) for c in dims]))
    values = fact.select(cells).groupBy("fact_column", "key_value").agg(F.count(F.lit(1)).alias("fact_rows"))
    keys = [dim.select(F.lit(c).alias("fact_column"), text(dim, key)) for c, (dim, key) in dims.items()]
    missing = values.join(_union(keys, T.StructType(schema.fields[:2]), fact.sparkSession), ["fact_column", "key_value"], "left_anti")
    return missing.select(*schema.names)


def not_null_violations(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per table and required column holding nulls, with the number of null rows."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("null_count", T.LongType()),
        ]
    )
    frames = []
    spark = None
    for name, (df, cols) in tables.items():
        spark = df.sparkSession
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in cols])
        ).alias("p")
        frames.append(
            counts.select(pairs)
            .select(F.lit(name).alias("table_name"), "p.column_name", "p.null_count")
            .filter(F.col("null_count") > 0)
        )
    return _union(frames, schema, spark)


def length_violations(
    tables: Mapping[str, tuple[DataFrame, str, Mapping[str, int]]]
) -> DataFrame:
    """Values longer than the declared length (trailing spaces ignored), per business id."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("business_id", T.LongType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("max_length", T.IntegerType()),
        ]
    )
    frames = []
    spark = None
    for name, (df, id_col, limits) in tables.items():
        spark = df.sparkSession
        checks = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        stored_length(F.col(c)).alias("length"),
                        F.lit(n).alias("max_length"),
                    )
                    for c, n in limits.items()
                ]
            )
        ).alias("chk")
        over = (
            df.select(F.col(id_col).cast("bigint").alias("business_id"), checks)
            .select("business_id", "chk.*")
            .filter(F.col("length") > F.col("max_length"))
        )
        frames.append(
            over.groupBy("column_name", "business_id")
            .agg(F.max("length").cast("int").alias("length"), F.first("max_length").cast("int").alias("max_length"))
            .select(F.lit(name).alias("table_name"), "column_name", "business_id", "length", "max_length")
        )
    return _union(frames, schema, spark)


def referenced_date_violations(fact: DataFrame, start, end) -> DataFrame:
    """Fact dates outside a replacement calendar ``[start, end]``, with their fact-row counts."""
    d = F.col("date_key")
    return (
        fact.filter(~d.between(date_lit(start), date_lit(end)))
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
