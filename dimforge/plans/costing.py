"""Cost of sales with the units received first taken as sold first.

Received and sold units of an item are numbered from 0. What the first n received units cost together is a
curve that bends where one receipt ends and the next begins, so the cost of a month's sales is the
difference between two of its points. Each item needs two look-ups a month, whatever the number of
units, and no sale is paired with the receipts it draws on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.asof import asof_lookup


def latest_lines(feed: DataFrame, document_key: str, changed_at: str = "last_modified_when") -> DataFrame:
    """The lines of each document's latest version, repeated lines kept."""
    latest = feed.groupBy(document_key).agg(F.max(changed_at).alias("__latest"))
    return feed.join(latest, document_key).filter(F.col(changed_at) == F.col("__latest")).drop("__latest")


def sold_units(orders: DataFrame) -> DataFrame:
    """Units sold per item and month, with the number of units sold in all earlier months."""
    monthly = (
        latest_lines(orders, "order_id")
        .filter(F.col("stock_item_id").isNotNull() & (F.col("quantity") > 0))
        .groupBy("stock_item_id", F.trunc("order_date_key", "month").alias("month_start"))
        .agg(F.sum("quantity").alias("sold_units"))
    )
    upto = F.sum("sold_units").over(Window.partitionBy("stock_item_id").orderBy("month_start"))
    return monthly.withColumn("sold_before", upto - F.col("sold_units"))


def receipts(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Units and cost of each receipt: purchase lines as last reported, in units of the item at that time.

    Lines without an amount, a price or a known number of units in an outer bring nothing.
    """
    lines = latest_lines(purchases, "purchase_order_id").filter(F.col("stock_item_id").isNotNull())
    lines = lines.dropDuplicates(["purchase_order_id", "stock_item_id", "last_modified_when"]).select(
        "purchase_order_id", "stock_item_id", "last_modified_when", "received_outers", "expected_unit_price"
    )
    sized = asof_lookup(
        lines, items, left_key="stock_item_id", left_time="last_modified_when", right_key="stock_item_id",
        right_time="valid_from", right_columns=["quantity_per_outer"], prefix="",
    )
    return sized.select(
        "stock_item_id", "last_modified_when", "purchase_order_id",
        (F.col("received_outers") * F.col("quantity_per_outer")).alias("units"),
        (F.col("received_outers") * F.col("expected_unit_price")).cast("decimal(28,2)").alias("cost"),
    ).filter((F.col("units") > 0) & F.col("cost").isNotNull())


def numbered_receipts(received: DataFrame) -> DataFrame:
    """Receipts with the units and cost of all earlier receipts of the item.

    Sums run over days first and then within a day, so an item with very many receipts is no single task.
    """
    received = received.withColumn("day", F.to_date("last_modified_when"))
    earlier_days = Window.partitionBy("stock_item_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = (
        Window.partitionBy("stock_item_id", "day").orderBy("last_modified_when", "purchase_order_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0)).cast("bigint" if c == "units" else "decimal(38,2)")
    days = received.groupBy("stock_item_id", "day").agg(F.sum("units").alias("units"), F.sum("cost").alias("cost"))
    days = days.select(
        "stock_item_id", "day", before("units", earlier_days).alias("day_units"), before("cost", earlier_days).alias("day_cost")
    )
    return received.join(days, ["stock_item_id", "day"]).select(
        "stock_item_id", "units", "cost",
        (F.col("day_units") + before("units", same_day)).alias("units_before"),
        (F.col("day_cost") + before("cost", same_day)).cast("decimal(38,2)").alias("cost_before"),
    )


def cost_of_sales(orders: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold per stock item and month, how many of them have a received unit, and what those cost.

    A unit may be sold before it is received. Units sold beyond all receipts have no cost.
    """
    edge = lambda sign, at: F.struct(F.lit(sign).alias("sign"), at.alias("at"))
    edges = sold_units(orders).select(
        "stock_item_id", "month_start", "sold_units",
        F.inline(F.array(edge(-1, F.col("sold_before")), edge(1, F.col("sold_before") + F.col("sold_units")))),
    )
    reached = asof_lookup(
        edges, numbered_receipts(receipts(purchases, items)), left_key="stock_item_id", left_time="at",
        right_key="stock_item_id", right_time="units_before",
        right_columns=["units", "cost", "units_before", "cost_before"], prefix="",
    )
    taken = F.least(F.col("at") - F.col("units_before"), F.col("units"))  # units of the receipt at the edge
    signed = lambda c: F.when(F.col("sign") > 0, c).otherwise(-c)
    share = F.col("cost").cast("double") * taken / F.col("units")
    # Whole receipts are subtracted as decimals, so that large sums lose no cents.
    cost = F.sum(signed(F.col("cost_before"))).cast("double") + F.sum(signed(share))
    return reached.groupBy("stock_item_id", "month_start").agg(
        F.max("sold_units").alias("sold_units"),
        F.coalesce(F.sum(signed(F.col("units_before") + taken)), F.lit(0)).cast("bigint").alias("costed_units"),
        F.coalesce(cost, F.lit(0.0)).alias("cost"),
    )
