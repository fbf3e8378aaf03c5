"""Incremental runs over a tiny made-up item feed and order feed, including a stopped run."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dimforge.functions.dates import OPEN_END
from dimforge.plans import incremental as I
from dimforge.sources.tables import Sources
from dimforge.sources.warehouse import Warehouse
from sources import write_sources

T = dt.datetime


def _item(item_id, price, valid_from, valid_to=OPEN_END):
    return (item_id, f"Item {item_id}", "Red", "Each", "Box", "Brand", "M", 7, 10, False,
            f"BC{item_id}", D("15.000"), D(price), None, D("0.500"), None, valid_from, valid_to)


def _line(order_id, item_id, quantity, modified):
    return (modified.date(), order_id, None, "made-up line", "Each", quantity, D("10.00"),
            D("15.000"), None, None, None, 1, 1, item_id, 1, None, modified)


ITEMS = [
    _item(1, "10.00", T(2021, 1, 1)),
    _item(1, "12.00", T(2021, 1, 10)),
    _item(1, "13.00", T(2021, 1, 15)),
    _item(2, "5.00", T(2021, 1, 11)),
]
ORDERS = [
    _line(7, 1, 1, T(2021, 1, 5)),
    _line(7, 1, 2, T(2021, 1, 5)),
    _line(7, 1, 3, T(2021, 1, 15)),
    _line(8, 99, 1, T(2021, 1, 12)),
]


@pytest.fixture()
def feeds(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "src"), {"stock_item_changes": ITEMS, "order_changes": ORDERS})
    src = Sources(spark, folder)
    return src.stock_item_changes, src.order_changes


def _run(wh, feeds, cutoff, hook=None):
    items, orders = feeds
    dim = I.load_stock_item(wh, items, cutoff, hook)
    fact = I.load_orders(wh, orders, cutoff, hook)
    return dim, fact


def _dim(df):
    return sorted((r.stock_item_key, r.stock_item_id, r.valid_from, r.valid_to) for r in df.collect())


def _fact(df):
    return sorted((r.order_id, r.quantity, r.stock_item_key) for r in df.collect())


def test_three_runs(spark, feeds, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    dim, fact = _run(wh, feeds, T(2021, 1, 10))
    assert _dim(dim) == [(1, 1, T(2021, 1, 1), T(2021, 1, 10)), (2, 1, T(2021, 1, 10), OPEN_END)]
    assert _fact(fact) == [(7, 1, 1), (7, 2, 1)]
    dim, fact = _run(wh, feeds, T(2021, 1, 20))
    second = [
        (1, 1, T(2021, 1, 1), T(2021, 1, 10)),
        (2, 1, T(2021, 1, 10), T(2021, 1, 15)),
        (3, 1, T(2021, 1, 15), OPEN_END),
        (4, 2, T(2021, 1, 11), OPEN_END),
    ]
    assert _dim(dim) == second
    assert _fact(fact) == [(7, 3, 3), (8, 1, 0)]
    dim, fact = _run(wh, feeds, T(2021, 1, 20))
    assert _dim(dim) == second
    assert _fact(fact) == [(7, 3, 3), (8, 1, 0)]
    lineage = {r.lineage_key: (r.table_name, r.completed) for r in wh.lineage().collect()}
    assert lineage[1] == ("StockItem", True) and lineage[2] == ("Order", True)
    assert len(lineage) == 6


def test_stopped_run_is_repeated(spark, feeds, tmp_path):
    clean = Warehouse(spark, str(tmp_path / "clean"))
    _run(clean, feeds, T(2021, 1, 10))
    want_dim, want_fact = _run(clean, feeds, T(2021, 1, 20))

    wh = Warehouse(spark, str(tmp_path / "crash"))
    _run(wh, feeds, T(2021, 1, 10))

    def stop(table, step):
        if table == "Order" and step == "published":
            raise I.RunStopped("drill")

    with pytest.raises(I.RunStopped):
        _run(wh, feeds, T(2021, 1, 20), stop)
    assert wh.last_cutoff("Order") == T(2021, 1, 10)
    incomplete = [r for r in wh.lineage().collect() if not r.completed]
    assert [r.table_name for r in incomplete] == ["Order"]
    dim, fact = _run(wh, feeds, T(2021, 1, 20))
    assert _dim(dim) == _dim(want_dim)
    assert _fact(fact) == _fact(want_fact)


def test_cutoff_from_clock():
    assert I.run_cutoff(T(2021, 1, 1, 0, 2, 3, 456000)) == T(2020, 12, 31, 23, 57, 3)


def test_change_windows_partition_the_feed(spark, feeds):
    items, _ = feeds
    a, b, c = None, T(2021, 1, 10), T(2021, 1, 20)
    first = I.stock_item_changes(items, a, b).count()
    second = I.stock_item_changes(items, b, c).count()
    assert first + second == I.stock_item_changes(items, a, c).count() == 4
    assert I.stock_item_changes(items, c, b).count() == 0


def test_missing_totals_are_computed_exactly(spark):
    # Made-up order lines: totals missing on the first, present on the second.
    rows = [
        (dt.date(2021, 1, 1), 1, None, "x", "Each", 3, D("2.35"), D("15.000"), None, None, None,
         1, 1, 1, 1, None, T(2021, 1, 1)),
        (dt.date(2021, 1, 1), 2, None, "y", "Each", 1, D("1.00"), D("15.000"), D("9.99"), D("1.50"),
         D("11.49"), 1, 1, 1, 1, None, T(2021, 1, 1)),
    ]
    from dimforge.sources.tables import SOURCE_SCHEMAS

    df = spark.createDataFrame(rows, SOURCE_SCHEMAS["order_changes"])
    got = {r.order_id: r for r in I.with_order_totals(df).collect()}
    # 3 * 2.35 = 7.05; tax 7.05 * 15 / 100 = 1.0575 -> 1.06 (half away from zero)
    assert (got[1].total_excluding_tax, got[1].tax_amount, got[1].total_including_tax) == (
        D("7.05"), D("1.06"), D("8.11"))
    assert (got[2].total_excluding_tax, got[2].tax_amount, got[2].total_including_tax) == (
        D("9.99"), D("1.50"), D("11.49"))


def test_stage_quarantines_failing_rows(spark):
    long_name = "x" * 101
    rows = [_item(1, "1.00", T(2021, 1, 1)), _item(2, "1.00", T(2021, 1, 1))]
    bad_len = list(_item(3, "1.00", T(2021, 1, 1)))
    bad_len[1] = long_name + "   "
    bad_null = list(_item(4, "1.00", T(2021, 1, 1)))
    bad_null[10] = None
    ok_trailing = list(_item(5, "1.00", T(2021, 1, 1)))
    ok_trailing[1] = "y" * 100 + "    "
    from dimforge.sources.tables import SOURCE_SCHEMAS

    df = spark.createDataFrame(rows + [tuple(bad_len), tuple(bad_null), tuple(ok_trailing)],
                               SOURCE_SCHEMAS["stock_item_changes"])
    good, bad = I.stock_item_stage_check(df)
    assert sorted(r.stock_item_id for r in good.collect()) == [1, 2, 5]
    reasons = {r.stock_item_id: r.reject_reason for r in bad.collect()}
    assert reasons == {3: "stock_item longer than 100", 4: "null barcode"}


def test_scd2_merge_twice_changes_nothing(spark, feeds):
    items, _ = feeds
    empty = spark.createDataFrame([], I.WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
    once = I.merge_scd2(empty, items, 1)
    twice = I.merge_scd2(once, items, 1)
    assert _dim(once) == _dim(twice)
    assert once.filter(F.col("valid_to") <= F.col("valid_from")).count() == 0


def test_backlog_runs_equal_one_run_and_keep_keys(spark, feeds, tmp_path):
    items, _ = feeds
    wh = Warehouse(spark, str(tmp_path / "backlog"))
    seen = {}
    for cutoff in (T(2021, 1, 2), T(2021, 1, 12), T(2021, 1, 31)):
        dim = I.load_stock_item(wh, items, cutoff)
        for r in dim.collect():
            assert seen.setdefault((r.stock_item_id, r.valid_from), r.stock_item_key) == r.stock_item_key
    once = I.load_stock_item(Warehouse(spark, str(tmp_path / "once")), items, T(2021, 1, 31))
    cols = [c for c in once.columns if c not in ("stock_item_key", "lineage_key")]
    assert sorted(map(tuple, dim.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))
    lineage = {r.stock_item_key: r.lineage_key for r in dim.collect()}
    # Run 1 (lineage 1) keys item 1's first version; run 2 (lineage 2) the next two, in
    # (item, valid_from) order; run 3 (lineage 3) the last.
    assert lineage == {1: 1, 2: 2, 3: 2, 4: 3}


def test_version_overlaps_match_brute_force(spark):
    # Made-up, deliberately broken dimension: overlaps within items 1 and 3, an empty version.
    rows = [
        (1, 1, T(2021, 1, 1), T(2021, 1, 20)),
        (2, 1, T(2021, 1, 5), T(2021, 1, 10)),
        (3, 1, T(2021, 1, 10), T(2021, 2, 1)),
        (4, 1, T(2021, 2, 1), OPEN_END),
        (5, 2, T(2021, 1, 1), T(2021, 1, 1)),
        (6, 3, T(2021, 1, 1), OPEN_END),
        (7, 3, T(2021, 3, 1), T(2021, 4, 1)),
        (8, 3, T(2021, 3, 15), OPEN_END),
    ]
    dim = spark.createDataFrame(
        rows, "stock_item_key bigint, stock_item_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    got = sorted(
        (r.stock_item_id, r.first_key, r.second_key, r.reason) for r in I.version_overlaps(dim).collect()
    )
    want = sorted(
        [(a[1], a[0], b[0], "overlap") for a in rows for b in rows
         if a[1] == b[1] and a[2] < b[2] < a[3]]
        + [(a[1], a[0], None, "empty") for a in rows if a[3] <= a[2]]
    )
    assert got == want


def test_order_load_rewrites_only_touched_months(spark, tmp_path):
    orders = ORDERS + [_line(9, 2, 4, T(2021, 3, 1))]
    folder = write_sources(spark, str(tmp_path / "src"), {"stock_item_changes": ITEMS, "order_changes": orders})
    src = Sources(spark, folder)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    _run(wh, (src.stock_item_changes, src.order_changes), T(2021, 1, 20))
    january = wh.partition_versions(I.ORDER_TABLE)["2021-01-01"]
    _, fact = _run(wh, (src.stock_item_changes, src.order_changes), T(2021, 3, 2))
    parts = wh.partition_versions(I.ORDER_TABLE)
    assert parts["2021-01-01"] == january
    assert sorted(parts) == ["2021-01-01", "2021-03-01"]
    assert _fact(fact) == [(7, 3, 3), (8, 1, 0), (9, 4, 4)]
