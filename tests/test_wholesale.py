"""The daily run of all loads over the smallest tables."""

import datetime as dt

from dimforge.plans import wholesale as W
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse


def test_a_repeated_run_stages_nothing_and_changes_nothing(spark, sf0001, tmp_path):
    src, wh = Sources(spark, sf0001), Warehouse(spark, str(tmp_path / "wh"))
    for _ in range(2):
        log = W.daily_load_all(wh, src, dt.datetime(2022, 1, 1, 0, 5))
    rows = sorted(log.collect())
    assert [r.lineage_key for r in rows] == list(range(1, 9))
    assert [r.table_name for r in rows] == ["City", "StockItem", "Order", "Purchase"] * 2
    first, again = rows[:4], rows[4:]
    assert all(r.previous_cutoff is None and r.staged_rows > 0 and r.stored_rows > 0 for r in first)
    assert all(r.previous_cutoff == r.target_cutoff == dt.datetime(2022, 1, 1) for r in again)
    assert all(r.staged_rows == r.quarantined_rows == 0 for r in again)
    assert [r.stored_rows for r in again] == [r.stored_rows for r in first]
    assert first[1].quarantined_rows == src.stock_item_changes.filter(
        "valid_from <= timestamp_ntz'2022-01-01'"
    ).count() - first[1].staged_rows
