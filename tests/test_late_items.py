"""Order lines loaded before their item versions end with the keys of lines loaded after them."""

import datetime as dt
from collections import Counter

from dimforge.plans import incremental as I
from dimforge.plans.late_items import repair_item_keys
from dimforge.plans.loads import WAREHOUSE_TABLES
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse

CUTS = [dt.datetime(2019, 7, 1), dt.datetime(2021, 1, 1), dt.datetime(2025, 1, 1)]


def test_late_items_lead_to_the_same_keys(spark, sf0001, tmp_path):
    src = Sources(spark, sf0001)
    items, orders = src.stock_item_changes, src.order_changes
    late, early = Warehouse(spark, str(tmp_path / "late")), Warehouse(spark, str(tmp_path / "early"))
    late.create({I.STOCK_ITEM_TABLE: WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE]})
    I.load_orders(late, orders, CUTS[0], index_items=True)
    repaired = 0
    for before, now in zip(CUTS, CUTS[1:]):
        I.load_stock_item(late, items, before)
        repaired += repair_item_keys(late, before).count()
        I.load_orders(late, orders, now, index_items=True)
    I.load_stock_item(late, items, CUTS[-1])
    assert repaired + repair_item_keys(late, CUTS[-1]).count() > 0
    for cut in CUTS:
        I.load_stock_item(early, items, cut)
    I.load_orders(early, orders, CUTS[-1])
    rows = lambda w: Counter(map(str, I.read_order_fact(w).drop("lineage_key").collect()))
    assert rows(late) == rows(early)
    versions = late.partition_versions(I.ORDER_TABLE)
    assert repair_item_keys(late, CUTS[-1]).count() == 0
    assert late.partition_versions(I.ORDER_TABLE) == versions  # nothing was written again
