"""Daily runs taken back leave the warehouse as it was before them."""

from collections import Counter

import pytest

from dimforge.jobs.etl import UNDO_RUNS
from dimforge.plans import incremental as I
from dimforge.plans import undo
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse


def _rows(df, *left_out):
    return Counter(map(str, df.drop(*left_out).collect()))


def _state(wh):
    return _rows(wh.read(I.STOCK_ITEM_TABLE)), _rows(I.read_order_fact(wh)), wh.last_cutoff("StockItem"), wh.last_cutoff("Order")


def test_runs_taken_back_and_run_again(spark, sf0001, tmp_path):
    src, root = Sources(spark, sf0001), str(tmp_path / "wh")
    wh, states = Warehouse(spark, root), []
    for now in UNDO_RUNS:
        undo.daily_load(wh, src.stock_item_changes, src.order_changes, now)
        states.append(_state(wh))
    assert states[1][0] != states[2][0] and all(a[1] != b[1] for a, b in zip(states, states[1:]))

    undo.take_back(wh, 3)
    assert _state(wh) == states[1]
    wh = Warehouse(spark, root)  # as a new session finds it
    assert _state(wh) == states[1]
    assert {r.lineage_key for r in wh.lineage().collect() if r.taken_back} == {5, 6, 7, 8}

    versions = wh.partition_versions(I.ORDER_TABLE), wh.current_version(I.STOCK_ITEM_TABLE), wh.lineage().count()
    undo.take_back(wh, 3)
    assert versions == (wh.partition_versions(I.ORDER_TABLE), wh.current_version(I.STOCK_ITEM_TABLE), wh.lineage().count())

    for now in UNDO_RUNS[2:]:
        undo.daily_load(wh, src.stock_item_changes, src.order_changes, now)
    items = wh.read(I.STOCK_ITEM_TABLE)
    again = _rows(I.read_order_fact(wh), "stock_item_key", "lineage_key"), _rows(items, "stock_item_key", "lineage_key")
    fresh = Warehouse(spark, str(tmp_path / "fresh"))
    fact = I.daily_load(fresh, src.stock_item_changes, src.order_changes, UNDO_RUNS[-1])
    drop = ("stock_item_key", "lineage_key")
    assert again == (_rows(fact, *drop), _rows(fresh.read(I.STOCK_ITEM_TABLE), *drop))

    undo.take_back(wh, 1)  # everything
    assert I.read_order_fact(wh).count() == wh.read(I.STOCK_ITEM_TABLE, items.schema).count() == 0
    assert wh.last_cutoff("Order") is None
    with pytest.raises(ValueError):
        undo.take_back(wh, 99)
