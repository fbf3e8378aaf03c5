"""Streams fed file by file, stopped and restarted from their checkpoints, end equal to batch."""

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from compare import rows_of_spark
from dimforge.functions.dates import OPEN_END
from dimforge.plans import incremental as I
from dimforge.plans import star
from dimforge.sources.tables import SOURCE_SCHEMAS
from dimforge.sources.warehouse import Warehouse
from dimforge.streaming import feeds

T = dt.datetime
CAL = star.CalendarRange(dt.date(2021, 1, 1), dt.date(2021, 12, 31))

# Made-up ledger in arrival order: file 3 repeats transaction 2 and brings a back-dated row.
FILES = [
    [(1, 1, T(2021, 1, 5), D("100.00"), 1), (2, 1, T(2021, 2, 5), D("-30.00"), 1)],
    [(3, 2, T(2021, 1, 9), D("50.00"), 2), (4, 1, T(2021, 3, 1), D("5.00"), 2)],
    [(2, 1, T(2021, 2, 5), D("-30.00"), 1), (5, 1, T(2021, 1, 20), D("-10.00"), 2)],
]


def _write(spark, folder, i, rows, name="account_transactions"):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).coalesce(1).write.parquet(
        os.path.join(folder, f"part-{i}")
    )


def _all(spark):
    return spark.createDataFrame([r for f in FILES for r in f], SOURCE_SCHEMAS["account_transactions"])


def test_ledger_landing_survives_restart(spark, tmp_path):
    incoming, out, ck = (str(tmp_path / d) for d in ("in", "out", "ck"))
    os.makedirs(incoming)
    _write(spark, incoming, 0, FILES[0])
    stream = feeds.read_folder_stream(spark, incoming + "/*", "account_transactions", 1)
    feeds.land_ledger(stream, out, ck)
    for i in (1, 2):
        _write(spark, incoming, i, FILES[i])
    stream = feeds.read_folder_stream(spark, incoming + "/*", "account_transactions", 1)
    feeds.land_ledger(stream, out, ck)
    landed = spark.read.schema(SOURCE_SCHEMAS["account_transactions"]).parquet(out)
    assert rows_of_spark(landed) == rows_of_spark(_all(spark).distinct())


def _item(item_id, price, valid_from):
    return (item_id, f"Item {item_id}", "Red", "Each", "Box", "Brand", "M", 7, 10, False,
            f"BC{item_id}", D("15.000"), D(price), None, D("0.500"), None, valid_from, OPEN_END)


def test_stock_item_stream_equals_one_merge(spark, tmp_path):
    incoming, ck = str(tmp_path / "in"), str(tmp_path / "ck")
    os.makedirs(incoming)
    batches = [
        [_item(1, "10.00", T(2021, 1, 1)), _item(2, "5.00", T(2021, 1, 3))],
        [_item(1, "12.00", T(2021, 1, 10)), _item(1, "10.00", T(2021, 1, 1))],
        [_item(1, "11.00", T(2021, 1, 5))],
    ]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    keys_seen = {}
    for i, rows in enumerate(batches):
        _write(spark, incoming, i, rows, "stock_item_changes")
        stream = feeds.read_folder_stream(spark, incoming + "/*", "stock_item_changes", 1)
        feeds.merge_stock_item_stream(stream, wh, ck)
        for r in wh.read(feeds.ITEM_STREAM_DIMENSION).collect():
            ident = (r.stock_item_id, r.valid_from)
            assert keys_seen.setdefault(ident, r.stock_item_key) == r.stock_item_key
    got = wh.read(feeds.ITEM_STREAM_DIMENSION).drop("stock_item_key", "lineage_key")
    every = spark.createDataFrame([r for b in batches for r in b], SOURCE_SCHEMAS["stock_item_changes"])
    empty = spark.createDataFrame([], I.WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
    want = I.merge_scd2(empty, every, 1).drop("stock_item_key", "lineage_key")
    assert rows_of_spark(got) == rows_of_spark(want)
    ends = {(r.stock_item_id, r.valid_from): r.valid_to for r in got.collect()}
    assert ends[(1, T(2021, 1, 1))] == T(2021, 1, 5)
    assert ends[(1, T(2021, 1, 5))] == T(2021, 1, 10)


def test_batch_markers_survive_a_new_session_object(spark, tmp_path):
    root = str(tmp_path / "wh")
    ledger = feeds.BatchLedger(Warehouse(spark, root), "s")
    assert not ledger.applied(3)
    ledger.commit(3, [])
    assert ledger.applied(3)
    again = feeds.BatchLedger(Warehouse(spark, root), "s")
    assert again.applied(3) and not again.applied(4)


def test_catalog_stays_small_over_many_batches(spark, tmp_path):
    root = str(tmp_path / "wh")
    wh = Warehouse(spark, root, compact_after=5)
    kept = wh.publish({"fact/a": spark.range(3)})["fact/a"].count()
    wh.commit_versions([wh.write_part("fact/b", spark.range(i)) for i in (1, 2)])
    ledger = feeds.BatchLedger(wh, "s")
    for i in range(20):
        ledger.commit(i, [])
        fresh = Warehouse(spark, root)
        assert len(fresh._catalog()) <= 4 + 5
        assert feeds.BatchLedger(fresh, "s").applied(i)
    assert fresh.read("fact/a").count() == kept == 3
    assert fresh.read_parts("fact/b", spark.range(1).schema).count() == 3


def test_stream_reads_a_file_and_a_folder_alike(spark, sf0001, tmp_path):
    single = spark.read.parquet(f"{sf0001}/account_transactions.parquet")
    single.repartition(3).write.parquet(str(tmp_path / "in/account_transactions.parquet"))
    counts = []
    for source in (sf0001, str(tmp_path / "in")):
        out = tmp_path / f"out{len(counts)}"
        stream = feeds.read_table_stream(spark, source, "account_transactions")
        stream.writeStream.format("parquet").option("checkpointLocation", f"{out}-progress").trigger(
            availableNow=True
        ).start(str(out)).awaitTermination()
        counts.append(spark.read.parquet(str(out)).count())
    assert counts == [single.count()] * 2


def test_ids_seen_are_kept_outside_the_heap(spark, sf0001, tmp_path):
    stream = feeds.read_table_stream(spark, sf0001, "account_transactions")
    feeds.land_ledger(stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "ck" / "offsets" / "0").read_text()
    assert not set(feeds.ROCKSDB) & set(spark.conf.getAll)  # the session is left as it was
