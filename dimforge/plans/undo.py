"""Daily runs that can be taken back.

Loads write new versions of tables and leave the earlier ones in place. Before each run the versions in
force are noted, so taking a run back publishes those again without reading or writing any rows. The
folders of earlier versions must be kept for as long as runs may be taken back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.plans import incremental as I
from dimforge.sources.warehouse import Warehouse

RUNS = "integration/runs"
RUNS_SCHEMA = T.StructType([
    T.StructField("run", T.LongType()), T.StructField("last_lineage_key", T.LongType()),
    T.StructField("table_name", T.StringType()), T.StructField("path", T.StringType()),
])


def _in_force(warehouse: Warehouse) -> dict[str, str | None]:
    """Where the stock item dimension and each month of the order fact are stored now."""
    current = warehouse.current_version(I.STOCK_ITEM_TABLE)
    months = warehouse.partition_versions(I.ORDER_TABLE)
    return {I.STOCK_ITEM_TABLE: current and current[1], **{f"{I.ORDER_TABLE}@{m}": path for m, path in months.items()}}


def daily_load(warehouse: Warehouse, item_feed: DataFrame, order_feed: DataFrame, now: dt.datetime, hook: I.Hook | None = None) -> DataFrame:
    """One daily run, numbered from 1, that :func:`take_back` can undo. A run that stops keeps its number."""
    run = (warehouse.read_appended(RUNS, RUNS_SCHEMA).agg(F.max("run")).first()[0] or 0) + 1
    marks = [(run, warehouse.last_lineage_key(), name, path) for name, path in _in_force(warehouse).items()]
    warehouse.append(RUNS, warehouse.spark.createDataFrame(marks, RUNS_SCHEMA).coalesce(1))
    return I.daily_load(warehouse, item_feed, order_feed, now, hook)


def take_back(warehouse: Warehouse, first_run: int) -> None:
    """Take back run ``first_run`` and all later ones: dimension, order fact and cutoffs are as before it.

    Cutoffs go back first. If this stops in between, the next load merges the same changes again, which is
    harmless, and taking the runs back again completes it. The calendar keeps its days, and quarantined
    rows stay.
    """
    marks = warehouse.read_appended(RUNS, RUNS_SCHEMA).filter(F.col("run") == first_run).collect()
    if not marks:
        raise ValueError(f"there is no run {first_run}")
    warehouse.take_back_loads(after=marks[0].last_lineage_key)
    before = {r.table_name: r.path for r in marks}
    changed = [name for name, path in _in_force(warehouse).items() if path != before.get(name)]
    if changed:
        warehouse.commit_versions([(name, warehouse.current_version(name)[0] + 1, before.get(name)) for name in changed])
