"""Repair stored order lines whose stock item versions arrived after them.

An order line takes the key of the item version in effect when it changed. If the version is loaded
later, the line has an older version's key, or 0. Order loads that index their items also store, for each item and
order month, when a line last changed. A repair takes the versions loaded since the last one, asks the
index which months may hold lines of theirs, and looks up only these months' lines again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.plans import incremental as I
from dimforge.plans.loads import WAREHOUSE_TABLES
from dimforge.sources.warehouse import Warehouse

REPAIR = "OrderItemKeys"
INDEX_SCHEMA = T.StructType([
    T.StructField("stock_item_id", T.LongType()), T.StructField(I.ORDER_MONTH, T.StringType()), T.StructField("latest", T.TimestampNTZType()),
])


def repair_item_keys(warehouse: Warehouse, target: dt.datetime) -> DataFrame:
    """Give every stored order line the key that a merge would give it now, and publish the changed months.

    Returns month_start, repaired_lines and newly_known_lines (those that had key 0) for each month with
    a changed line. ``target`` is the cutoff recorded with the repair. Repairing again changes nothing.
    """
    lineage_key, since = warehouse.open_lineage(REPAIR, target), warehouse.last_load(REPAIR)
    dimension = warehouse.read(I.STOCK_ITEM_TABLE, WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
    late = dimension.filter(F.col("lineage_key") > since).groupBy("stock_item_id").agg(F.min("valid_from").alias("late_from"))
    index = warehouse.read_parts(I.ITEM_INDEX, INDEX_SCHEMA)
    months = [r[0] for r in index.join(late, "stock_item_id").filter("latest >= late_from").select(I.ORDER_MONTH).distinct().collect()]

    fact = I.ORDER_FACT
    lines = warehouse.read_partitions(I.ORDER_TABLE, fact.stored_schema, months).withColumn(I.ORDER_MONTH, I.order_month())
    lines = lines.join(late, "stock_item_id", "left")
    affected = F.coalesce(F.col("last_modified_when") >= F.col("late_from"), F.lit(False))
    looked_up = I.resolve_stock_item_keys(lines.filter(affected).withColumn("old_key", F.col("stock_item_key")).drop("stock_item_key"), dimension)
    _, _, path = warehouse.write_version(f"{I.ORDER_TABLE}_repaired_lines", looked_up)
    looked_up = warehouse.spark.read.schema(looked_up.schema).parquet(path)
    changes = (
        looked_up.filter("old_key <> stock_item_key")
        .groupBy(I.ORDER_MONTH, F.trunc("order_date_key", "month").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("repaired_lines"), F.count_if(F.col("old_key") == I.UNKNOWN_MEMBER_KEY).alias("newly_known_lines"))
    )
    changed = sorted({r[0] for r in changes.select(I.ORDER_MONTH).collect()})
    if changed:
        stored = [*fact.stored_schema.names, I.ORDER_MONTH]
        rows = lines.filter(~affected).select(*stored).unionByName(looked_up.select(*stored)).filter(F.col(I.ORDER_MONTH).isin(changed))
        warehouse.commit_versions(warehouse.write_partitions(I.ORDER_TABLE, rows, I.ORDER_MONTH, changed, nonempty=set(changed)))
    warehouse.commit_load(REPAIR, target, lineage_key)
    return changes.drop(I.ORDER_MONTH)
