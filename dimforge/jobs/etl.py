"""Incremental-load queries over the wholesaler's change feeds, each ``(spark, source_dir)``.

Stateful queries run against a fresh warehouse folder under the session's checkpoint folder, so
every call starts from empty control state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.dates import ts_lit
from dimforge.plans import incremental as I
from dimforge.plans import late_items, star, undo
from dimforge.session import scratch_path
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse, stored

DEFAULT_TARGET = dt.datetime(2022, 1, 1)
FULL_TARGET = dt.datetime(2025, 1, 1)
DEFAULT_NOW = dt.datetime(2022, 1, 1, 0, 5)


def _wh(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def _staged_items(src: Sources, target: dt.datetime = DEFAULT_TARGET) -> DataFrame:
    good, _ = I.stock_item_stage_check(I.stock_item_changes(src.stock_item_changes, None, target))
    return good


def _loaded_dimension(src: Sources, target: dt.datetime) -> DataFrame:
    return I.load_stock_item(_wh(src.spark, "etl"), src.stock_item_changes, target)


def etl_stock_item_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock item versions changed up to 2022-01-01 00:00:00 (no earlier cutoff)."""
    return I.stock_item_changes(Sources(spark, source_dir).stock_item_changes, None, DEFAULT_TARGET)


def etl_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines changed up to 2022-01-01 00:00:00, with missing totals computed."""
    return I.order_changes(Sources(spark, source_dir).order_changes, None, DEFAULT_TARGET)


def etl_stage_stock_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the window up to 2022-01-01: staging replaced, failing rows quarantined."""
    src = Sources(spark, source_dir)
    good, bad = I.stock_item_stage_check(
        I.stock_item_changes(src.stock_item_changes, None, DEFAULT_TARGET)
    )
    wh = _wh(spark, "staging")
    staged = wh.publish({I.STOCK_ITEM_STAGING: good})[I.STOCK_ITEM_STAGING]
    wh.append("quarantine/stock_item", bad)
    return staged


def etl_merge_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged window up to 2022-01-01 merged into an empty versioned stock item dimension."""
    src = Sources(spark, source_dir)
    empty = spark.createDataFrame([], I.WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
    return stored(I.merge_scd2(empty, _staged_items(src), lineage_key=1), I.STOCK_ITEM_TABLE)


def etl_load_stock_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """One incremental stock item load at 2022-01-01 into a fresh warehouse."""
    return _loaded_dimension(Sources(spark, source_dir), DEFAULT_TARGET)


def etl_load_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock item then order loads at 2022-01-01 into a fresh warehouse; returns the order fact."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "etl")
    I.load_stock_item(wh, src.stock_item_changes, DEFAULT_TARGET)
    return I.load_orders(wh, src.order_changes, DEFAULT_TARGET)


def etl_merge_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order changes up to 2022-01-01 merged into an empty order fact, keys resolved as of change."""
    src = Sources(spark, source_dir)
    dimension = _loaded_dimension(src, DEFAULT_TARGET)
    staged = I.order_changes(src.order_changes, None, DEFAULT_TARGET)
    empty = spark.createDataFrame([], I.WAREHOUSE_TABLES[I.ORDER_TABLE])
    return stored(I.merge_orders(empty, staged, dimension, lineage_key=2), I.ORDER_TABLE)


def etl_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily entry point at 2022-01-01 00:05 (cutoff 00:00:00) from empty state."""
    src = Sources(spark, source_dir)
    return I.daily_load(_wh(spark, "daily"), src.stock_item_changes, src.order_changes, DEFAULT_NOW)


def _stop_after_order_publish(table: str, step: str) -> None:
    if table == "Order" and step == "published":
        raise I.RunStopped(f"{table} stopped after {step}")


def etl_restart_after_crash(spark: SparkSession, source_dir: str) -> DataFrame:
    """A daily run stopped between publishing the order fact and committing its cutoff, rerun."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "restart")
    first = dt.datetime(2021, 7, 1, 0, 5)
    I.daily_load(wh, src.stock_item_changes, src.order_changes, first)
    try:
        I.daily_load(wh, src.stock_item_changes, src.order_changes, DEFAULT_NOW, _stop_after_order_publish)
    except I.RunStopped:
        pass
    fact = I.daily_load(wh, src.stock_item_changes, src.order_changes, DEFAULT_NOW)
    return fact.drop("lineage_key")


def etl_backlog_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six yearly catch-up runs; returns the stock item dimension after the last."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "backlog")
    for year in range(2020, 2026):
        now = dt.datetime(year, 1, 1, 0, 5)
        I.daily_load(wh, src.stock_item_changes, src.order_changes, now)
    return wh.read(I.STOCK_ITEM_TABLE)


#: Start times of the daily runs of which the later ones are taken back.
UNDO_RUNS = [dt.datetime(2019, 7, 1, 0, 5), *(dt.datetime(y, 1, 1, 0, 5) for y in (2020, 2021, 2025))]


def etl_undo_runs(spark: SparkSession, source_dir: str, first_run: int = 3) -> DataFrame:
    """The order fact after four daily runs of which ``first_run`` and all later ones were taken back."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "undo")
    for now in UNDO_RUNS:
        undo.daily_load(wh, src.stock_item_changes, src.order_changes, now)
    undo.take_back(wh, first_run)
    return I.read_order_fact(wh)


#: Cutoffs of order loads; each stock item load comes one run later.
LATE_ITEM_CUTOFFS = [dt.datetime(2019, m, 1) for m in (4, 7, 10)] + [dt.datetime(y, 1, 1) for y in (2020, 2021, 2025)]


def etl_late_stock_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines repaired in each of seven runs in which stock items arrive one run after the orders."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "late-items")
    wh.create({I.STOCK_ITEM_TABLE: I.WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE]})
    log = None
    for run, (items_to, orders_to) in enumerate(zip([None, *LATE_ITEM_CUTOFFS], [*LATE_ITEM_CUTOFFS, None]), 1):
        if items_to is not None:
            I.load_stock_item(wh, src.stock_item_changes, items_to)
            repaired = late_items.repair_item_keys(wh, items_to).select(F.lit(run).alias("run"), "*")
            log = repaired if log is None else log.unionByName(repaired)
        if orders_to is not None:
            I.load_orders(wh, src.order_changes, orders_to, index_items=True)
    return log


def etl_extend_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """A 2019-2022 calendar extended with 2024 and every year of the staged order dates."""
    src = Sources(spark, source_dir)
    calendar = star.date_dimension(spark, dt.date(2019, 1, 1), dt.date(2022, 12, 31))
    years = [2024, *I.staged_order_years(src.order_changes)]
    return stored(I.extend_calendar(calendar, years), I.CALENDAR_TABLE)


def stock_item_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The version of each item in effect at 2022-01-01 00:00:00."""
    dim = _loaded_dimension(Sources(spark, source_dir), FULL_TARGET)
    at = ts_lit(DEFAULT_TARGET)
    return dim.filter((F.col("valid_from") <= at) & (at < F.col("valid_to"))).select(
        "stock_item_key", "stock_item_id", "stock_item", "unit_price",
        "recommended_retail_price", "tax_rate", "valid_from", "valid_to",
    )


def check_version_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlapping or empty versions of the fully loaded stock item dimension (none expected)."""
    dim = _loaded_dimension(Sources(spark, source_dir), FULL_TARGET)
    return I.version_overlaps(dim)


def order_fact_monthly_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order volume and value per stock item and month, from the fully loaded order fact."""
    src = Sources(spark, source_dir)
    wh = _wh(spark, "orders-full")
    dim = I.load_stock_item(wh, src.stock_item_changes, FULL_TARGET)
    fact = I.load_orders(wh, src.order_changes, FULL_TARGET)
    keys = dim.select("stock_item_key", "stock_item_id")
    return (
        fact.join(keys, "stock_item_key", "left")
        .groupBy("stock_item_id", F.trunc("order_date_key", "month").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("total_excluding_tax").cast("decimal(18,2)").alias("total_excluding_tax"),
            F.sum("total_including_tax").cast("decimal(18,2)").alias("total_including_tax"),
        )
    )


# --------------------------------------------------------------------------- results stated in SQL


def _staged_items_sql(target: str) -> str:
    lengths = " AND ".join(
        f"length(rtrim({c})) <= {n}" for c, n in I.STOCK_ITEM_LENGTHS.items()
    )
    required = " AND ".join(f"{c} IS NOT NULL" for c in I.STOCK_ITEM_REQUIRED)
    return (
        f"SELECT * FROM stock_item_changes WHERE valid_from <= TIMESTAMP '{target}' "
        f"AND {required} AND {lengths}"
    )


def dimension_sql(target: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY stock_item_id, valid_from) AS BIGINT) AS stock_item_key,
  stock_item_id, stock_item, color, selling_package, buying_package, brand, size, lead_time_days,
  quantity_per_outer, is_chiller_stock, barcode, tax_rate, unit_price, recommended_retail_price,
  typical_weight_per_unit, photo, valid_from,
  CASE WHEN nxt IS NOT NULL AND nxt < valid_to THEN nxt ELSE valid_to END AS valid_to,
  CAST(1 AS BIGINT) AS lineage_key
FROM (
  SELECT *, lead(valid_from) OVER (PARTITION BY stock_item_id ORDER BY valid_from) AS nxt
  FROM (SELECT DISTINCT ON (stock_item_id, valid_from) * FROM ({_staged_items_sql(target)})
        ORDER BY stock_item_id, valid_from)
)
"""


ETL_STOCK_ITEM_CHANGES_SQL = (
    "SELECT * FROM stock_item_changes WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00'"
)

_ORDER_TOTALS = """
SELECT order_date_key, order_id, backorder_id, description, package, quantity, unit_price, tax_rate,
  CASE WHEN fill THEN CAST(quantity * unit_price AS DECIMAL(18,2)) ELSE total_excluding_tax END AS total_excluding_tax,
  CASE WHEN fill THEN CAST(round(CAST(quantity * unit_price * tax_rate AS DECIMAL(30,5)) * 0.01, 2) AS DECIMAL(18,2)) ELSE tax_amount END AS tax_amount,
  CASE WHEN fill THEN CAST(CAST(quantity * unit_price AS DECIMAL(18,2))
      + CAST(round(CAST(quantity * unit_price * tax_rate AS DECIMAL(30,5)) * 0.01, 2) AS DECIMAL(18,2)) AS DECIMAL(18,2))
    ELSE total_including_tax END AS total_including_tax,
  city_id, customer_id, stock_item_id, salesperson_id, picker_id, last_modified_when
FROM (
  SELECT *, (total_excluding_tax IS NULL AND tax_amount IS NULL AND total_including_tax IS NULL
             AND quantity IS NOT NULL AND unit_price IS NOT NULL) AS fill
  FROM order_changes WHERE last_modified_when <= TIMESTAMP '{target}'
)
"""

ETL_ORDER_CHANGES_SQL = _ORDER_TOTALS.format(target="2022-01-01 00:00:00")

ETL_STAGE_STOCK_ITEMS_SQL = _staged_items_sql("2022-01-01 00:00:00")

ETL_MERGE_SCD2_SQL = dimension_sql("2022-01-01 00:00:00")
ETL_LOAD_STOCK_ITEM_SQL = ETL_MERGE_SCD2_SQL


def order_fact_sql(target: str, lineage: int = 2) -> str:
    return f"""
WITH dim AS ({dimension_sql(target)}),
ch AS ({_ORDER_TOTALS.format(target=target)}),
latest AS (SELECT order_id, max(last_modified_when) AS m FROM ch GROUP BY order_id),
lines AS (SELECT ch.* FROM ch JOIN latest ON ch.order_id = latest.order_id AND ch.last_modified_when = latest.m)
SELECT l.order_id, l.order_date_key, l.backorder_id, l.description, l.package, l.quantity, l.unit_price,
  l.tax_rate, l.total_excluding_tax, l.tax_amount, l.total_including_tax,
  coalesce((SELECT max(d.stock_item_key) FROM dim d WHERE d.stock_item_id = l.stock_item_id
            AND d.valid_from <= l.last_modified_when AND l.last_modified_when < d.valid_to), 0) AS stock_item_key,
  l.city_id, l.customer_id, l.salesperson_id, l.picker_id, l.last_modified_when,
  CAST({lineage} AS BIGINT) AS lineage_key
FROM lines l
"""


ETL_LOAD_ORDERS_SQL = order_fact_sql("2022-01-01 00:00:00")
ETL_MERGE_ORDERS_SQL = ETL_LOAD_ORDERS_SQL
ETL_DAILY_SQL = ETL_LOAD_ORDERS_SQL

STOCK_ITEM_AS_OF_SQL = f"""
SELECT stock_item_key, stock_item_id, stock_item, unit_price, recommended_retail_price, tax_rate,
  valid_from, valid_to
FROM ({dimension_sql('2025-01-01 00:00:00')})
WHERE valid_from <= TIMESTAMP '2022-01-01 00:00:00' AND TIMESTAMP '2022-01-01 00:00:00' < valid_to
"""

ORDER_FACT_MONTHLY_BY_ITEM_SQL = f"""
WITH dim AS ({dimension_sql('2025-01-01 00:00:00')}),
f AS ({order_fact_sql('2025-01-01 00:00:00')})
SELECT d.stock_item_id, CAST(date_trunc('month', f.order_date_key) AS DATE) AS month_start,
  CAST(count(*) AS BIGINT) AS line_count, CAST(sum(f.quantity) AS BIGINT) AS quantity,
  CAST(sum(f.total_excluding_tax) AS DECIMAL(18,2)) AS total_excluding_tax,
  CAST(sum(f.total_including_tax) AS DECIMAL(18,2)) AS total_including_tax
FROM f LEFT JOIN dim d ON d.stock_item_key = f.stock_item_key
GROUP BY 1, 2
"""

def _extend_calendar_sql() -> str:
    from dimforge.jobs.bank import calendar_sql

    return calendar_sql(
        """
SELECT DISTINCT date_key FROM (
  SELECT CAST(range AS DATE) AS date_key FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY)
  UNION ALL
  SELECT CAST(range AS DATE) FROM (SELECT DISTINCT year(order_date_key) AS y FROM order_changes
                                   WHERE order_date_key IS NOT NULL UNION SELECT 2024) ys,
    range(make_date(CAST(ys.y AS INTEGER), 1, 1), make_date(CAST(ys.y AS INTEGER) + 1, 1, 1), INTERVAL 1 DAY)
)
"""
    )


ETL_EXTEND_CALENDAR_SQL = _extend_calendar_sql()

LATE_STOCK_ITEMS_SQL = f"""
WITH cutoffs AS (
  SELECT run, cutoff, lag(cutoff) OVER (ORDER BY run) AS before
  FROM (VALUES {", ".join(f"({i}, TIMESTAMP '{c}')" for i, c in enumerate(LATE_ITEM_CUTOFFS, 2))}) AS t(run, cutoff)
),
versions AS (SELECT DISTINCT stock_item_id, valid_from, valid_to FROM ({_staged_items_sql('2025-01-01 00:00:00')})),
lines AS (
  SELECT run, cutoff, before, o.*, row_number() OVER () AS line
  FROM cutoffs JOIN order_changes AS o ON last_modified_when <= cutoff
  QUALIFY last_modified_when = max(last_modified_when) OVER (PARTITION BY run, order_id)
),
found AS (
  SELECT run, line, order_date_key, last_modified_when,
    max(valid_from) FILTER (valid_from <= before) AS old_from, max(valid_from) AS new_from,
    arg_max(valid_to, valid_from) FILTER (valid_from <= before) AS old_to, arg_max(valid_to, valid_from) AS new_to
  FROM lines AS l LEFT JOIN versions AS v
    ON v.stock_item_id = l.stock_item_id AND valid_from <= last_modified_when AND valid_from <= cutoff
  GROUP BY ALL
),
keyed AS (
  SELECT *, CASE WHEN last_modified_when < old_to THEN old_from END AS was, CASE WHEN last_modified_when < new_to THEN new_from END AS now
  FROM found
)
SELECT run, CAST(date_trunc('month', order_date_key) AS DATE) AS month_start, count(*) AS repaired_lines, count(*) FILTER (was IS NULL) AS newly_known_lines
FROM keyed WHERE was IS DISTINCT FROM now GROUP BY ALL
"""

# Keys and lineage follow the two runs that stay: the first run's versions are numbered before the second's.
UNDO_RUNS_SQL = f"""
SELECT f.* REPLACE (coalesce(k.key_by_run, 0) AS stock_item_key,
  CASE WHEN last_modified_when <= TIMESTAMP '2019-07-01' THEN 2 ELSE 4 END AS lineage_key)
FROM ({order_fact_sql('2020-01-01 00:00:00')}) AS f LEFT JOIN (
  SELECT stock_item_key, row_number() OVER (ORDER BY valid_from > TIMESTAMP '2019-07-01', stock_item_id, valid_from) AS key_by_run
  FROM ({dimension_sql('2020-01-01 00:00:00')})
) AS k USING (stock_item_key)
"""
