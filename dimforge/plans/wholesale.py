"""Loads of the wholesaler's cities and purchases, and the daily run of all its tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.asof import asof_lookup
from dimforge.plans import incremental as I
from dimforge.plans.loads import WAREHOUSE_TABLES
from dimforge.sources.tables import SOURCE_SCHEMAS, Sources
from dimforge.sources.warehouse import Warehouse

CITY_TABLE = "dimension/city"
CITY_STAGING = "integration/city_staging"
PURCHASE_STAGING = "integration/purchase_staging"
LOAD_LOG = "report/loads"

CITY = I.VersionedDimension(
    "city_key", ("city_id",), "valid_from", "valid_to", tuple(SOURCE_SCHEMAS["city_changes"].names)
)
PURCHASE_FACT = I.DocumentFact("fact/purchase", "purchase_order_id")

LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("lineage_key", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("previous_cutoff", T.TimestampNTZType()),
        T.StructField("target_cutoff", T.TimestampNTZType()),
        T.StructField("staged_rows", T.LongType()),
        T.StructField("quarantined_rows", T.LongType()),
        T.StructField("stored_rows", T.LongType()),
    ]
)


def load_city(warehouse: Warehouse, feed: DataFrame, target: dt.datetime) -> DataFrame:
    """One incremental load of the versioned city dimension."""
    lineage_key = warehouse.open_lineage("City", target)
    changes = feed.filter(I.in_window("valid_from", warehouse.last_cutoff("City"), target))
    staged = warehouse.publish({CITY_STAGING: changes})[CITY_STAGING]
    merged = I.merge_scd2(warehouse.read(CITY_TABLE, WAREHOUSE_TABLES[CITY_TABLE]), staged, lineage_key, CITY)
    published = warehouse.publish({CITY_TABLE: merged})[CITY_TABLE]
    warehouse.commit_load("City", target, lineage_key)
    return published


def load_purchases(warehouse: Warehouse, feed: DataFrame, target: dt.datetime) -> DataFrame:
    """One incremental load of the purchase fact.

    A purchase order's latest version replaces all its stored lines.  An order names an item once, so
    lines that were sent twice are one.  Stock item keys are those in effect at the change.
    """
    lineage_key = warehouse.open_lineage("Purchase", target)
    changes = feed.filter(I.in_window("last_modified_when", warehouse.last_cutoff("Purchase"), target))
    staged = warehouse.publish({PURCHASE_STAGING: changes})[PURCHASE_STAGING]
    lines = staged.dropDuplicates(["purchase_order_id", "stock_item_id", "last_modified_when"])
    items = warehouse.read(I.STOCK_ITEM_TABLE, WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
    table = PURCHASE_FACT.table
    warehouse.commit_versions(I.write_order_merge(warehouse, lines, items, lineage_key, table, PURCHASE_FACT))
    warehouse.commit_load("Purchase", target, lineage_key)
    return warehouse.read_partitions(table, PURCHASE_FACT.schema)


def daily_load_all(warehouse: Warehouse, src: Sources, now: dt.datetime) -> DataFrame:
    """Load cities, stock items, orders and purchases up to one cutoff and log what each load did.

    Returns the log of all runs so far.  Loads commit one by one: a run that stops is repeated, and
    what it had committed stages nothing again.
    """
    cutoff = I.run_cutoff(now)
    I.extend_published_calendar(warehouse, src.order_changes, now)
    steps = (
        ("City", src.city_changes, "valid_from", load_city, CITY_STAGING),
        ("StockItem", src.stock_item_changes, "valid_from", I.load_stock_item, I.STOCK_ITEM_STAGING),
        ("Order", src.order_changes, "last_modified_when", I.load_orders, I.ORDER_STAGING),
        ("Purchase", src.purchase_order_changes, "last_modified_when", load_purchases, PURCHASE_STAGING),
    )
    log = []
    for name, feed, changed_at, load, staging in steps:
        previous = warehouse.last_cutoff(name)
        rows = load(warehouse, feed, cutoff).count()
        changed = feed.filter(I.in_window(changed_at, previous, cutoff)).count()
        staged = warehouse.read(staging).count()
        log.append((warehouse.last_lineage_key(), name, previous, cutoff, staged, changed - staged, rows))
    warehouse.append(LOAD_LOG, warehouse.spark.createDataFrame(log, LOAD_LOG_SCHEMA))
    return warehouse.read_appended(LOAD_LOG, LOAD_LOG_SCHEMA)


def sales_by_region(orders: DataFrame, cities: DataFrame) -> DataFrame:
    """Orders, lines and totals per region and month, by the region of the city at the order's change."""
    placed = asof_lookup(
        orders.select(
            "order_id", "city_id", "last_modified_when", "total_excluding_tax", "total_including_tax",
            F.trunc("order_date_key", "month").alias("month_start"),
        ),
        cities, left_key="city_id", left_time="last_modified_when", right_key="city_id",
        right_time="valid_from", right_columns=["region_name", "valid_to"], prefix="at_",
    )
    region = F.when(F.col("last_modified_when") < F.col("at_valid_to"), F.col("at_region_name"))
    total = lambda c: F.sum(c).cast("decimal(18,2)").alias(c)
    # First by order, so that a large region's orders are counted without a list of them in one task.
    by_order = placed.groupBy(region.alias("region"), "month_start", "order_id").agg(
        F.count(F.lit(1)).alias("lines"), total("total_excluding_tax"), total("total_including_tax")
    )
    return by_order.groupBy("region", "month_start").agg(
        F.count("order_id").alias("order_count"), F.sum("lines").alias("line_count"),
        total("total_excluding_tax"), total("total_including_tax"),
    )


def stock_position(orders: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Units received, sold and left on hand per stock item and month.

    Sales count in the month of the order, receipts in that of the purchase line's last change.  Lines
    without a known item version form the item null; their receipts count as 0, as the number of
    units in their outers isn't known.
    """
    none = F.lit(0).cast("bigint")
    moves = purchases.select(
        "stock_item_key", F.trunc("last_modified_when", "month").alias("month_start"),
        F.col("received_outers").alias("outers"), none.alias("sold"),
    ).unionByName(
        orders.select(
            "stock_item_key", F.trunc("order_date_key", "month").alias("month_start"),
            none.alias("outers"), F.col("quantity").alias("sold"),
        )
    )
    monthly = (
        moves.groupBy("stock_item_key", "month_start")
        .agg(F.sum("outers").alias("outers"), F.sum("sold").alias("sold"))
        .join(items.select("stock_item_key", "stock_item_id", "quantity_per_outer"), "stock_item_key", "left")
        .groupBy("stock_item_id", "month_start")
        .agg(
            F.coalesce(F.sum(F.col("outers") * F.col("quantity_per_outer")), none).alias("received_units"),
            F.coalesce(F.sum("sold"), none).alias("sold_units"),
        )
    )
    return monthly.withColumn(
        "units_on_hand",
        F.expr("sum(received_units - sold_units) over (partition by stock_item_id order by month_start)"),
    )
