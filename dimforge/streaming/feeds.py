"""Structured Streaming versions of the ledger and change-feed loads.

Every query keeps its progress in a checkpoint folder, so stopping it at any point and starting it
again neither loses nor repeats input.  Sinks are made exactly-once in one of two ways:

* the ledger landing uses Spark's file sink, whose commit log makes each micro-batch land once;
* ``foreachBatch`` merges record the micro-batch id in the same catalog append that publishes
  their tables, and skip a batch id that is already recorded (a replay after a crash).

Copies of a ledger transaction may arrive long after the original, so ledger de-duplication keeps
every transaction id seen in the state store (partitioned by id across executors, and kept outside
of their heaps unless the session names another store).  Nothing is dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from dimforge.plans import incremental as I
from dimforge.plans import snapshot_incremental as SI
from dimforge.plans import star
from dimforge.sources.tables import SOURCE_SCHEMAS
from dimforge.sources.warehouse import Warehouse


def read_table_stream(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet table ``<source_dir>/<name>.parquet`` with its declared schema.

    The table may be one file or a folder of part files.
    """
    table = f"{source_dir.rstrip('/')}/{name}.parquet"
    if _is_folder(spark, table):
        return read_folder_stream(spark, table, name, max_files_per_trigger)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "pathGlobFilter", f"{name}.parquet"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in whichever store Spark reads it from."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream every Parquet file arriving in ``folder`` with the declared schema of ``name``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_outside_heap(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a state store.

    A stream takes the settings when it starts; one that goes on from saved progress keeps its store.
    """
    known = spark.conf.getAll
    added = {} if STATE_STORE in known else {k: v for k, v in ROCKSDB.items() if k not in known}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


def _run(stream: DataFrame, writer, available_now: bool = True):
    with _state_outside_heap(stream.sparkSession):
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


# --------------------------------------------------------------------------- ledger landing


def land_ledger(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Land each ledger transaction exactly once (copies dropped, late rows kept) as Parquet."""
    distinct = stream.dropDuplicates(["transaction_id"])
    writer = (
        distinct.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(stream, writer, available_now)


def land_arrivals(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True):
    """Log the id of every ledger row that arrives, copies included, exactly once as Parquet."""
    writer = (
        stream.select("transaction_id")
        .writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return _run(stream, writer, available_now)


# --------------------------------------------------------------------------- idempotent foreachBatch


class BatchLedger:
    """Records the last applied micro-batch of one stream in a warehouse, committed with its tables.

    The marker is a catalog entry without data whose version follows the batch id, appended in the
    same commit as the batch's table versions, so checking it needs no Spark job. Micro-batches of a
    stream are applied in order, so the last one tells of all before it.
    """

    def __init__(self, warehouse: Warehouse, stream_name: str):
        self.warehouse = warehouse
        self.marker = f"integration/applied_batches/{stream_name}"

    def applied(self, batch_id: int) -> bool:
        last = self.warehouse.current_version(self.marker)
        return last is not None and batch_id < last[0]

    def commit(self, batch_id: int, written: list[tuple[str, int, str | None]]) -> None:
        self.warehouse.commit_versions([*written, (self.marker, batch_id + 1, None)])


def run_batches(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
):
    """Call ``apply(batch, batch_id)`` for each micro-batch, with progress kept in ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return _run(stream, writer, available_now)


# --------------------------------------------------------------------------- monthly snapshot


def maintain_monthly_snapshot(
    stream: DataFrame,
    warehouse: Warehouse,
    accounts: DataFrame,
    atm: DataFrame,
    checkpoint: str,
    calendar: star.CalendarRange = star.CalendarRange(),
    available_now: bool = True,
):
    """Keep ``fact/account_monthly`` current from the ledger stream.

    Transactions are de-duplicated in the state store, so each reaches the merge once; each
    micro-batch is then merged additively (monthly aggregates, affected accounts recomputed).
    """
    batches = BatchLedger(warehouse, "ledger_monthly")
    distinct = stream.dropDuplicates(["transaction_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batches.applied(batch_id):
            return
        written = SI.merge_ledger_batch_versions(
            warehouse, batch, accounts, atm, calendar, skip_merged=False
        )
        batches.commit(batch_id, written)

    return run_batches(distinct, apply, checkpoint, available_now)


# --------------------------------------------------------------------------- order feed


ORDER_STREAM_FACT = "fact/order_stream"


def merge_order_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    dimension: DataFrame,
    checkpoint: str,
    available_now: bool = True,
):
    """Upsert whole orders from the order change feed into ``fact/order_stream``."""
    batches = BatchLedger(warehouse, "order_feed")
    totals = I.with_order_totals(stream.select(*I.ORDER_FEED_COLUMNS))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batches.applied(batch_id):
            return
        written = I.write_order_merge(warehouse, batch, dimension, batch_id, ORDER_STREAM_FACT)
        batches.commit(batch_id, written)

    return run_batches(totals, apply, checkpoint, available_now)


# --------------------------------------------------------------------------- stock item feed


ITEM_STREAM_DIMENSION = "dimension/stock_item_stream"


def merge_stock_item_stream(
    stream: DataFrame, warehouse: Warehouse, checkpoint: str, available_now: bool = True
):
    """Maintain the versioned stock item dimension ``dimension/stock_item_stream`` from the feed."""
    batches = BatchLedger(warehouse, "stock_item_feed")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batches.applied(batch_id):
            return
        stored = warehouse.read(ITEM_STREAM_DIMENSION, I.WAREHOUSE_TABLES[I.STOCK_ITEM_TABLE])
        merged = I.merge_scd2(stored, batch.select(*I.STOCK_ITEM_COLUMNS), lineage_key=batch_id)
        batches.commit(batch_id, [warehouse.write_version(ITEM_STREAM_DIMENSION, merged)])

    return run_batches(stream, apply, checkpoint, available_now)
