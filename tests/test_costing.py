"""Cost of sales against one written-out unit for each unit received and sold."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from compare import duck
from dimforge.jobs import wholesale
from dimforge.plans.costing import cost_of_sales
from dimforge.sources.tables import SOURCE_SCHEMAS


def _rows(spark, name, rows):
    """Rows of a source table of which only some columns are given, the others null."""
    schema = SOURCE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _made_up(seed):
    """Random order, purchase and item changes of a few items, with versions, copies and gaps."""
    rnd, day = random.Random(seed), lambda n: dt.datetime(2021, 1, 1) + dt.timedelta(days=n)
    items = [{"stock_item_id": i, "valid_from": day(40 * v), "valid_to": day(9999), "quantity_per_outer": rnd.choice([None, 1, 3, 7])}
             for i in (1, 2, 3) for v in range(4)]
    orders, purchases = [], []
    for o in range(60):
        for version in range(rnd.choice([1, 1, 2])):
            when = day(rnd.randrange(150) + 200 * version)
            orders += [{"order_id": o, "stock_item_id": rnd.choice([None, 1, 1, 2, 4]), "quantity": rnd.randrange(-1, 9),
                        "order_date_key": day(o).date(), "last_modified_when": when} for _ in range(rnd.randrange(1, 4))]
            purchases += 2 * [{"purchase_order_id": o, "stock_item_id": i, "received_outers": rnd.choice([None, -2, 0, 1, 2, 3]),
                               "expected_unit_price": rnd.choice([None, D("0.10"), D("9.99"), D("7.00")]), "last_modified_when": when}
                              for i in rnd.sample([1, 2, 3], 2)]
    return orders, purchases, items


def _unit_by_unit(orders, purchases, items):
    latest = lambda rows, key: [r for r in rows if r["last_modified_when"] == max(x["last_modified_when"] for x in rows if x[key] == r[key])]
    received, sold = defaultdict(list), defaultdict(list)
    seen = set()
    for p in sorted(latest(purchases, "purchase_order_id"), key=lambda p: (p["last_modified_when"], p["purchase_order_id"])):
        line = (p["purchase_order_id"], p["stock_item_id"])
        known = [v for v in items if v["stock_item_id"] == p["stock_item_id"] and v["valid_from"] <= p["last_modified_when"]]
        size = max(known, key=lambda v: v["valid_from"])["quantity_per_outer"] if known else None
        if line not in seen and None not in (size, p["received_outers"], p["expected_unit_price"]):
            received[p["stock_item_id"]] += [float(p["expected_unit_price"]) / size] * (p["received_outers"] * size)
        seen.add(line)
    for o in sorted(latest(orders, "order_id"), key=lambda o: o["order_date_key"]):
        if o["stock_item_id"] is not None:
            sold[o["stock_item_id"]] += [o["order_date_key"].replace(day=1)] * o["quantity"]
    result = defaultdict(lambda: [0, 0, 0.0])
    for item, months in sold.items():
        for n, month in enumerate(months):
            costs = received[item][n:n + 1]
            for i, value in enumerate((1, len(costs), sum(costs))):
                result[item, month][i] += value
    return {k: tuple(v) for k, v in result.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_costs_equal_a_count_unit_by_unit(spark, seed):
    tables = _made_up(seed)
    frames = [_rows(spark, n, t) for n, t in zip(("order_changes", "purchase_order_changes", "stock_item_changes"), tables)]
    got = {(r.stock_item_id, r.month_start): (r.sold_units, r.costed_units, pytest.approx(r.cost)) for r in cost_of_sales(*frames).collect()}
    want = _unit_by_unit(*tables)
    assert want == got
    assert any(c < s for s, c, _ in want.values()) and any(c > 0 for _, c, _ in want.values())


def test_no_rows(spark):
    frames = [_rows(spark, n, []) for n in ("order_changes", "purchase_order_changes", "stock_item_changes")]
    assert cost_of_sales(*frames).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_costs_equal_overlapping_ranges_in_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    key = lambda r: (r[0], r[1])
    got = sorted((tuple(r) for r in wholesale.stock_cost_of_sales(spark, source).collect()), key=key)
    want = sorted(duck(source).sql(wholesale.STOCK_COST_OF_SALES_SQL).fetchall(), key=key)
    assert [r[:4] for r in got] == [r[:4] for r in want] != []
    assert [r[4] for r in got] == pytest.approx([r[4] for r in want])
