"""Order lines joined with the stock item version in effect, while both feeds stream in out of step.

A line's version may arrive long after the line, and a later version may take its place, so a join that
waits for a watermark would either wait for ever or lose rows. Here each line is stored at once with the
best version known so far. When versions arrive, the months that hold lines they apply to are looked up
again. The result therefore depends only on the rows that have arrived, not on their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.operators.asof import asof_lookup
from dimforge.sources.tables import SOURCE_SCHEMAS
from dimforge.sources.warehouse import Warehouse
from dimforge.streaming.feeds import BatchLedger, run_batches

PRICED_LINES = "fact/order_line_price"
ITEM_VERSIONS = "integration/item_price_versions"
CHANGE_MONTH = "change_month"

LINE = T.StructType([SOURCE_SCHEMAS["order_changes"][c] for c in ("order_id", "last_modified_when", "stock_item_id", "quantity", "unit_price")])
VERSION = T.StructType([SOURCE_SCHEMAS["stock_item_changes"][c] for c in ("stock_item_id", "valid_from", "valid_to", "unit_price")])
PRICED = T.StructType([*LINE, T.StructField("item_valid_from", T.TimestampNTZType()), T.StructField("list_price", VERSION["unit_price"].dataType)])


def _month() -> Column:
    return F.coalesce(F.trunc("last_modified_when", "month").cast("string"), F.lit("none"))


def _months(lines: DataFrame) -> set[str]:
    return {r[0] for r in lines.select(_month()).distinct().collect()}


def _priced(lines: DataFrame, versions: DataFrame) -> DataFrame:
    found = asof_lookup(
        lines, versions, left_key="stock_item_id", left_time="last_modified_when", right_key="stock_item_id",
        right_time="valid_from", right_columns=["valid_from", "valid_to", "unit_price"], prefix="item_",
    )
    valid = F.col("last_modified_when") < F.col("item_valid_to")
    return found.select(
        *LINE.names, F.when(valid, F.col("item_valid_from")).alias("item_valid_from"),
        F.when(valid, F.col("item_unit_price")).alias("list_price"),
    )


def _months_to_repair(warehouse: Warehouse, arrived: DataFrame) -> set[str] | None:
    """Months with stored lines that an arrived version may apply to; ``None`` if no version arrived."""
    first = arrived.agg(F.min("valid_from")).first()[0]
    if first is None:
        return None
    later = [m for m in warehouse.partition_versions(PRICED_LINES) if m >= f"{first:%Y-%m}-01"]
    spans = arrived.groupBy("stock_item_id").agg(F.min("valid_from").alias("first_from"), F.max("valid_from").alias("last_from"))
    stored = warehouse.read_partitions(PRICED_LINES, PRICED, later).join(spans, "stock_item_id")
    older = F.col("item_valid_from").isNull() | (F.col("item_valid_from") < F.col("last_from"))
    return _months(stored.filter((F.col("last_modified_when") >= F.col("first_from")) & older))


def merge_arrivals(warehouse: Warehouse, lines: DataFrame, arrived: DataFrame) -> list[tuple[str, int, str | None]]:
    """Write what new order lines and item versions change; the caller commits the entries.

    Only months with new lines, or with lines that a new version applies to, are written again.
    """
    written = []
    versions = warehouse.read(ITEM_VERSIONS, VERSION)
    repair = _months_to_repair(warehouse, arrived)
    if repair is not None:
        written.append(warehouse.write_version(ITEM_VERSIONS, versions.unionByName(arrived).distinct()))
        versions = warehouse.spark.read.schema(VERSION).parquet(written[0][2])
    months = sorted(_months(lines) | (repair or set()))
    if months:
        rows = warehouse.read_partitions(PRICED_LINES, PRICED, months).select(*LINE.names).unionByName(lines)
        priced = _priced(rows, versions).withColumn(CHANGE_MONTH, _month())
        written += warehouse.write_partitions(PRICED_LINES, priced, CHANGE_MONTH, months, nonempty=set(months))
    return written


def price_order_lines(orders: DataFrame, items: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True):
    """Keep the order lines with their item versions current from both feeds, read as one stream.

    Each feed goes at its own pace, and both share one checkpoint and one writer.
    """
    batches = BatchLedger(warehouse, "order_line_price")
    none = lambda schema: F.lit(None).cast(schema)
    both = orders.select(F.struct(*LINE.names).alias("line"), none(VERSION).alias("version")).unionByName(
        items.select(none(LINE).alias("line"), F.struct(*VERSION.names).alias("version"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        if not batches.applied(batch_id):
            lines, arrived = (batch.filter(F.col(c).isNotNull()).select(f"{c}.*") for c in ("line", "version"))
            batches.commit(batch_id, merge_arrivals(warehouse, lines, arrived))

    return run_batches(both, apply, checkpoint, available_now)


def read_priced_lines(warehouse: Warehouse) -> DataFrame:
    """Every order line that has arrived, with its item version's start and list price (null if none)."""
    return warehouse.read_partitions(PRICED_LINES, PRICED)
