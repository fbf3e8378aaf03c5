"""What the source tables don't declare, found from their values; each job takes ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimforge.operators import profiling
from dimforge.sources.tables import SOURCE_SCHEMAS, Sources

KEYED_TABLES = [
    "currencies", "cities", "locations", "countries", "bank_customers", "bank_employees", "accounts",
    "account_transactions", "city_changes", "purchase_order_changes",
]


def find_source_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of all source tables whose values nearly all occur in another column."""
    src = Sources(spark, source_dir)
    return profiling.find_references({t: src.table(t) for t in SOURCE_SCHEMAS}, missing_percent=1)


def find_source_dependencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimal keys of ten source tables, and which columns determine others."""
    src = Sources(spark, source_dir)
    return profiling.find_dependencies({t: src.table(t) for t in KEYED_TABLES})


SOURCE_REFERENCES_SQL = f"""
WITH cells AS ({" UNION ALL ".join(
    f"SELECT '{t}.{f.name}' AS col, '{f.dataType.simpleString()}' AS kind, CAST({f.name} AS VARCHAR) AS v, count(*) AS n FROM {t} WHERE {f.name} IS NOT NULL GROUP BY ALL"
    for t, schema in SOURCE_SCHEMAS.items() for f in schema if f.dataType.simpleString() in ("bigint", "string")
)}),
totals AS (SELECT col, sum(n) AS filled, count(*) AS vals FROM cells GROUP BY col),
pairs AS (
  SELECT c.col AS child, p.col AS parent, sum(c.n) AS found, count(*) AS used
  FROM cells AS c JOIN cells AS p ON c.kind = p.kind AND c.v = p.v AND c.col <> p.col GROUP BY ALL
)
SELECT child, parent, c.filled AS child_rows, c.filled - found AS missing_rows, used AS used_values, p.vals AS parent_values
FROM pairs JOIN totals AS c ON c.col = child JOIN totals AS p ON p.col = parent
WHERE (c.filled - found) * 100 <= c.filled
"""
