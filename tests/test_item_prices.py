"""Order lines and item versions that arrive in any order end with the same prices."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from compare import rows_of_spark
from dimforge.functions.dates import OPEN_END
from dimforge.sources.tables import SOURCE_SCHEMAS
from dimforge.sources.warehouse import Warehouse
from dimforge.streaming import feeds, item_prices

T = dt.datetime


def _line(order, when, item):
    return {"order_id": order, "last_modified_when": when, "stock_item_id": item, "quantity": 1, "unit_price": D("3.00")}


def _version(item, start, price, end=OPEN_END):
    return {"stock_item_id": item, "valid_from": start, "valid_to": end, "unit_price": D(price)}


# Made-up feeds: a repeated line, lines without an item or before its first version, a version that
# comes twice, one that ends early and one that is back-dated.
LINES = [
    [_line(1, T(2021, 1, 5), 1), _line(1, T(2021, 1, 5), 1), _line(2, T(2021, 2, 5), None)],
    [_line(3, T(2021, 3, 1), 1), _line(4, T(2020, 12, 1), 1), _line(5, T(2021, 3, 9), 2)],
    [_line(1, T(2021, 4, 1), 1), _line(6, T(2021, 2, 10), 2), _line(7, T(2021, 2, 10), 9)],
]
VERSIONS = [
    [_version(1, T(2021, 1, 1), "1.00"), _version(2, T(2021, 2, 1), "5.00", T(2021, 3, 1))],
    [_version(1, T(2021, 3, 1), "3.00"), _version(1, T(2021, 1, 1), "1.00")],
    [_version(1, T(2021, 1, 5), "2.00")],
]
WANT = {
    (1, T(2021, 1, 5)): (T(2021, 1, 5), D("2.00")), (2, T(2021, 2, 5)): (None, None), (3, T(2021, 3, 1)): (T(2021, 3, 1), D("3.00")),
    (4, T(2020, 12, 1)): (None, None), (5, T(2021, 3, 9)): (None, None), (1, T(2021, 4, 1)): (T(2021, 3, 1), D("3.00")),
    (6, T(2021, 2, 10)): (T(2021, 2, 1), D("5.00")), (7, T(2021, 2, 10)): (None, None),
}


@pytest.mark.parametrize("arrivals", ["oioioi", "oooiii", "iiiooo"])
def test_prices_do_not_depend_on_the_order_of_arrival(spark, tmp_path, arrivals):
    names = {"o": "order_changes", "i": "stock_item_changes"}
    waiting = {"o": list(LINES), "i": list(VERSIONS)}
    for name in names.values():
        os.makedirs(tmp_path / name)
    for n, feed in enumerate(arrivals):
        schema = SOURCE_SCHEMAS[names[feed]]
        rows = [tuple(r.get(c) for c in schema.names) for r in waiting[feed].pop(0)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / names[feed]))
        wh = Warehouse(spark, str(tmp_path / "wh"))  # each run starts from saved progress only
        streams = [feeds.read_folder_stream(spark, str(tmp_path / name), name, 1) for name in names.values()]
        item_prices.price_order_lines(*streams, wh, str(tmp_path / "progress"))
    got = item_prices.read_priced_lines(wh)
    want = [(*(r[c] for c in item_prices.LINE.names), *WANT[r["order_id"], r["last_modified_when"]]) for part in LINES for r in part]
    assert rows_of_spark(got) == rows_of_spark(spark.createDataFrame(want, item_prices.PRICED))


def test_only_months_with_changes_are_written_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def merge(lines, versions):
        frames = [spark.createDataFrame([tuple(r[c] for c in s.names) for r in rows], s)
                  for rows, s in ((lines, item_prices.LINE), (versions, item_prices.VERSION))]
        written = item_prices.merge_arrivals(wh, *frames)
        wh.commit_versions(written)
        return {name.partition("@")[2] for name, _, _ in written if "@" in name}

    assert merge([_line(i, T(2021, i, 3), 1) for i in (1, 2, 3)], VERSIONS[0]) == {"2021-01-01", "2021-02-01", "2021-03-01"}
    assert merge([], VERSIONS[0]) == set()
    assert merge([], [_version(1, T(2021, 3, 1), "3.00")]) == {"2021-03-01"}
    assert merge([_line(4, T(2021, 4, 3), 1)], []) == {"2021-04-01"}
