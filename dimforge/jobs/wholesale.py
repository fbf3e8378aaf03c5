"""Queries over all of the wholesaler's tables: cities, stock items, orders and purchases.

Each takes ``(spark, source_dir)`` and loads into a fresh warehouse under the checkpoint folder.  The
SQL constants state the results independently over the raw tables (DuckDB dialect).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dimforge.jobs import etl
from dimforge.plans import costing
from dimforge.plans import incremental as I
from dimforge.plans import wholesale as W
from dimforge.session import scratch_path
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "wholesale"))


def etl_load_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """The versioned city dimension after one load of all changes up to 2025-01-01."""
    return W.load_city(_warehouse(spark), Sources(spark, source_dir).city_changes, etl.FULL_TARGET)


def etl_load_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The purchase fact after stock items and purchases were loaded up to 2025-01-01."""
    src, wh = Sources(spark, source_dir), _warehouse(spark)
    I.load_stock_item(wh, src.stock_item_changes, etl.FULL_TARGET)
    return W.load_purchases(wh, src.purchase_order_changes, etl.FULL_TARGET)


def etl_daily_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of two runs of all loads, at 2022-01-01 and at 2025-01-01, from empty state."""
    src, wh = Sources(spark, source_dir), _warehouse(spark)
    W.daily_load_all(wh, src, dt.datetime(2022, 1, 1, 0, 5))
    return W.daily_load_all(wh, src, dt.datetime(2025, 1, 1, 0, 5))


def order_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per region and month, with each order in the region its city belonged to at the time."""
    src, wh = Sources(spark, source_dir), _warehouse(spark)
    cities = W.load_city(wh, src.city_changes, etl.FULL_TARGET)
    I.load_stock_item(wh, src.stock_item_changes, etl.FULL_TARGET)
    return W.sales_by_region(I.load_orders(wh, src.order_changes, etl.FULL_TARGET), cities)


def stock_position_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each stock item received, sold and left on hand, month by month."""
    src, wh = Sources(spark, source_dir), _warehouse(spark)
    items = I.load_stock_item(wh, src.stock_item_changes, etl.FULL_TARGET)
    orders = I.load_orders(wh, src.order_changes, etl.FULL_TARGET)
    return W.stock_position(orders, W.load_purchases(wh, src.purchase_order_changes, etl.FULL_TARGET), items)


def stock_cost_of_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost of the units sold per stock item and month, units received first taken as sold first."""
    src = Sources(spark, source_dir)
    return costing.cost_of_sales(src.order_changes, src.purchase_order_changes, src.stock_item_changes)


# --------------------------------------------------------------------------- results stated in SQL

_UP_TO = "2025-01-01 00:00:00"

CITY_DIMENSION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY city_id, valid_from) AS BIGINT) AS city_key, city_id, name, region_name,
  population, valid_from,
  least(valid_to, coalesce(lead(valid_from) OVER (PARTITION BY city_id ORDER BY valid_from), valid_to)) AS valid_to,
  CAST(1 AS BIGINT) AS lineage_key
FROM (SELECT DISTINCT * FROM city_changes WHERE valid_from <= TIMESTAMP '{_UP_TO}')
"""

PURCHASE_FACT_SQL = f"""
WITH dim AS ({etl.dimension_sql(_UP_TO)}),
lines AS (SELECT DISTINCT * FROM purchase_order_changes WHERE last_modified_when <= TIMESTAMP '{_UP_TO}'
          QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY purchase_order_id))
SELECT purchase_order_id, order_date_key, supplier_id, coalesce(d.stock_item_key, 0) AS stock_item_key,
  ordered_outers, received_outers, expected_unit_price, last_modified_when, CAST(2 AS BIGINT) AS lineage_key
FROM lines l LEFT JOIN dim d ON d.stock_item_id = l.stock_item_id
  AND d.valid_from <= l.last_modified_when AND l.last_modified_when < d.valid_to
"""

ORDER_SALES_BY_REGION_SQL = f"""
SELECT c.region_name AS region, CAST(date_trunc('month', order_date_key) AS DATE) AS month_start,
  count(DISTINCT order_id) AS order_count, count(*) AS line_count,
  CAST(sum(total_excluding_tax) AS DECIMAL(18,2)) AS total_excluding_tax,
  CAST(sum(total_including_tax) AS DECIMAL(18,2)) AS total_including_tax
FROM ({etl.order_fact_sql(_UP_TO)}) o LEFT JOIN ({CITY_DIMENSION_SQL}) c ON c.city_id = o.city_id
  AND c.valid_from <= o.last_modified_when AND o.last_modified_when < c.valid_to
GROUP BY 1, 2
"""

STOCK_POSITION_MONTHLY_SQL = f"""
WITH moves AS (
  SELECT stock_item_key, date_trunc('month', last_modified_when) AS m, received_outers AS outers, 0 AS sold
  FROM ({PURCHASE_FACT_SQL})
  UNION ALL
  SELECT stock_item_key, date_trunc('month', order_date_key), 0, quantity FROM ({etl.order_fact_sql(_UP_TO)})
),
monthly AS (
  SELECT stock_item_id, CAST(m AS DATE) AS month_start,
    CAST(coalesce(sum(outers * quantity_per_outer), 0) AS BIGINT) AS received_units,
    CAST(coalesce(sum(sold), 0) AS BIGINT) AS sold_units
  FROM moves LEFT JOIN ({etl.dimension_sql(_UP_TO)}) USING (stock_item_key) GROUP BY 1, 2
)
SELECT *, CAST(sum(received_units - sold_units) OVER (PARTITION BY stock_item_id ORDER BY month_start) AS BIGINT) AS units_on_hand
FROM monthly
"""

# Sold and received units as ranges of numbers; where two ranges overlap, units have a cost.
STOCK_COST_OF_SALES_SQL = """
WITH sold AS (
  SELECT stock_item_id, CAST(date_trunc('month', order_date_key) AS DATE) AS month_start, sum(quantity) AS units
  FROM (SELECT * FROM order_changes QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY order_id))
  WHERE stock_item_id IS NOT NULL AND quantity > 0 GROUP BY ALL
),
latest AS (
  SELECT DISTINCT * FROM purchase_order_changes
  QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY purchase_order_id)
),
received AS (
  SELECT p.stock_item_id, purchase_order_id, last_modified_when, received_outers * quantity_per_outer AS units,
    CAST(expected_unit_price AS DOUBLE) / quantity_per_outer AS unit_cost
  FROM latest AS p ASOF JOIN (SELECT DISTINCT stock_item_id, valid_from, quantity_per_outer FROM stock_item_changes) AS v
    ON v.stock_item_id = p.stock_item_id AND v.valid_from <= p.last_modified_when
  WHERE received_outers * quantity_per_outer > 0 AND expected_unit_price IS NOT NULL
),
sales AS (SELECT *, sum(units) OVER (PARTITION BY stock_item_id ORDER BY month_start) AS upto FROM sold),
stock AS (
  SELECT *, sum(units) OVER (PARTITION BY stock_item_id ORDER BY last_modified_when, purchase_order_id) AS upto FROM received
)
SELECT s.stock_item_id, month_start, CAST(any_value(s.units) AS BIGINT) AS sold_units,
  CAST(coalesce(sum(least(s.upto, r.upto) - greatest(s.upto - s.units, r.upto - r.units)) FILTER (r.units > 0), 0) AS BIGINT) AS costed_units,
  coalesce(sum((least(s.upto, r.upto) - greatest(s.upto - s.units, r.upto - r.units)) * unit_cost), 0) AS cost
FROM sales AS s LEFT JOIN stock AS r
  ON r.stock_item_id = s.stock_item_id AND r.upto - r.units < s.upto AND s.upto - s.units < r.upto
GROUP BY ALL
"""
