"""A dimension kept current from full extracts, over extracts in which members change, vanish and return."""

import datetime as dt
import random

import pytest

from dimforge.functions.dates import OPEN_END
from dimforge.plans import extracts
from dimforge.sources.warehouse import Warehouse
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("item", T.LongType()), T.StructField("name", T.StringType()), T.StructField("price", T.DecimalType(18, 2)), T.StructField("photo", T.BinaryType())])
DAY = [dt.datetime(2024, 1, d) for d in range(1, 9)]


def _loaded(spark, folder, *tables, buckets=4):
    """Versions as sorted tuples, and the buckets that each extract changed."""
    dimension, warehouse = extracts.ExtractedDimension("dimension/item", "item", SCHEMA, buckets), Warehouse(spark, folder)
    changed = [extracts.load_extract(warehouse, dimension, spark.createDataFrame(rows, SCHEMA), day) for day, rows in zip(DAY, tables)]
    found = extracts.read_extracted(warehouse, dimension).collect()
    return sorted(((r.item, r.name, r.photo and bytes(r.photo), r.valid_from, r.valid_to, r.closed_by) for r in found), key=str), changed


def test_a_member_is_closed_and_reopened(spark, scratch):
    a, b, c = (1, "a", None, b"x"), (2, None, None, None), (3, "c", None, b"")
    found, changed = _loaded(spark, scratch, [a, b, c], [a, c, c], [a, b, (3, "c", None, None)], [a, b, (3, "c", None, None)])
    assert found == sorted([
        (1, "a", b"x", DAY[0], OPEN_END, None),
        (2, None, None, DAY[0], DAY[1], "deletion"), (2, None, None, DAY[2], OPEN_END, None),
        (3, "c", b"", DAY[0], DAY[2], "change"), (3, "c", None, DAY[2], OPEN_END, None),
    ], key=str)
    assert changed[3] == [] and len(changed[1]) == 1  # equal buckets are skipped


def test_random_extracts_match_a_plain_history(spark, scratch):
    draw = random.Random(1)
    tables = [[(i, draw.choice("ab"), None, None) for i in range(25) if draw.random() < 0.7] for _ in range(5)] + [[]]
    found, _ = _loaded(spark, scratch, *tables)
    want, live = [], {}
    for day, rows in zip(DAY, tables):
        now = {r[0]: r[1] for r in rows}
        for i in sorted(live.keys() | now.keys()):
            if i in live and live[i][0] != now.get(i):
                want.append((i, live[i][0], None, live.pop(i)[1], day, "change" if i in now else "deletion"))
            if i in now:
                live.setdefault(i, (now[i], day))
    assert found == sorted(want, key=str) and not live


def test_an_older_extract_is_refused(spark, scratch):
    dimension, warehouse = extracts.ExtractedDimension("dimension/item", "item", SCHEMA), Warehouse(spark, scratch)
    extracts.load_extract(warehouse, dimension, spark.createDataFrame([(None, "x", None, None)], SCHEMA), DAY[1])
    assert extracts.read_extracted(warehouse, dimension).count() == 0
    with pytest.raises(ValueError, match="older"):
        extracts.load_extract(warehouse, dimension, spark.createDataFrame([], SCHEMA), DAY[0])


def test_extracts_are_compared_without_a_broadcast(spark, scratch, monkeypatch):
    plans, write = [], Warehouse.write_version

    def seen(self, table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, table, df)

    monkeypatch.setattr(Warehouse, "write_version", seen)
    _loaded(spark, scratch, [(1, "a", None, None)], [(1, "b", None, None)])
    assert "SortMergeJoin" in plans[-1] and "Broadcast" not in plans[-1]
