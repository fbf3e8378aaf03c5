"""A Parquet warehouse folder with versioned tables and append-only control tables.

Parquet has no UPDATE, MERGE or transactions, so a table is replaced by writing a complete new
version into its own folder and then appending one row per table to a small catalog.  Readers
follow the catalog, so a crash before the catalog append leaves the previous versions in force,
and several tables appended in one catalog write are published together.  The design assumes one
writer per warehouse.

Control tables are tiny (a few rows per load) and the warehouse has one writer, so each is read
once per ``Warehouse`` object and then kept in driver memory together with the rows this object
appends; lookups of versions, cutoffs and keys therefore cost no Spark job.

Control tables (all append-only, a few rows per load):

* ``_catalog``      table, version, path; once most of its rows are superseded, the others go on in
  a new folder ``_catalog-N``, so reading it does not slow down over many commits
* ``_lineage``      lineage_key, table_name, cutoff, completed; a load appends one row when it
  starts and one with ``completed`` when it commits, and the latest completed cutoff of a table is
  its last committed cutoff; a load that was taken back has one more row with ``completed`` null
* ``_key_counters`` table_name, max_key (largest surrogate key ever issued)
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import scratch_path

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)
LINEAGE_SCHEMA = T.StructType(
    [
        T.StructField("lineage_key", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("cutoff", T.TimestampNTZType()),
        T.StructField("completed", T.BooleanType()),
    ]
)
COUNTER_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("max_key", T.LongType())]
)

_ARROW = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "timestamp_ntz": pa.timestamp("us")}


class Warehouse:
    """Versioned tables and control state under one root folder (local, HDFS or object store).

    The catalog is compacted when it has more than ``compact_after`` superseded rows.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 1000):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after
        self._catalog_name: str | None = None
        self._control: dict[str, list[dict]] = {}
        self._schemas: dict[str, T.StructType] = {}

    # ------------------------------------------------------------------ small helpers
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_control(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self._path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _rows(self, name: str, schema: T.StructType) -> list[dict]:
        if name not in self._control:
            self._control[name] = [r.asDict() for r in self._read_control(name, schema).collect()]
        return self._control[name]

    def _append_control(self, name: str, rows: list[tuple], schema: T.StructType) -> None:
        cached = self._rows(name, schema)
        # As an Arrow table the rows are part of the plan; plain tuples would need Python workers.
        columns = [pa.array([r[i] for r in rows], _ARROW[f.dataType.simpleString()]) for i, f in enumerate(schema)]
        self.spark.createDataFrame(pa.table(columns, schema.names), schema).coalesce(1).write.mode("append").parquet(
            self._path(name)
        )
        cached.extend(dict(zip(schema.fieldNames(), r)) for r in rows)

    def _catalog(self) -> list[dict]:
        """Rows of the latest catalog folder; a folder without a finished file does not count."""
        if self._catalog_name is None:
            pattern = self.spark._jvm.org.apache.hadoop.fs.Path(self._path("_catalog-*/part-*"))
            store = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration())
            names = [f.getPath().getParent().getName() for f in store.globStatus(pattern) or []]
            self._catalog_name = max(names, default="_catalog")
        return self._rows(self._catalog_name, CATALOG_SCHEMA)

    def _compact_catalog(self) -> None:
        """Go on in a new folder with the rows that count: the latest of each table, and all parts."""
        rows, latest = self._catalog(), {}
        for r in rows:
            name = r["path"] if r["table_name"].endswith("#part") else r["table_name"]
            if name not in latest or r["version"] > latest[name]["version"]:
                latest[name] = r
        if len(rows) - len(latest) > self.compact_after:
            number = int(self._catalog_name.partition("-")[2] or 0) + 1
            name = f"_catalog-{number:08d}"
            self._append_control(name, [tuple(r.values()) for r in latest.values()], CATALOG_SCHEMA)
            self._catalog_name = name

    # ------------------------------------------------------------------ tables
    def current_version(self, table: str) -> tuple[int, str] | None:
        best = None
        for r in self._catalog():
            if r["table_name"] == table and (best is None or r["version"] > best[0]):
                best = (r["version"], r["path"])
        return best

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def create(self, schemas: dict[str, T.StructType]) -> None:
        """Create empty tables that do not exist yet, as catalog entries only (no data folder).

        A version without a path is an empty table of its declared schema, so creating a whole
        layer of tables costs one catalog append.
        """
        missing = [name for name in schemas if self.current_version(name) is None]
        if missing:
            self.commit_versions([(name, 0, None) for name in missing])
            self._schemas.update({name: schemas[name] for name in missing})

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The published version of ``table``; ``None`` (or an empty frame of ``schema``) if none."""
        current = self.current_version(table)
        if current is None or current[1] is None:
            schema = schema or self._schemas.get(table)
            if current is not None and schema is None:
                raise ValueError(f"{table} was created empty; pass its schema to read it")
            return self.spark.createDataFrame([], schema) if schema is not None else None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(current[1])

    def write_version(self, table: str, df: DataFrame) -> tuple[str, int, str]:
        """Write ``df`` as the next version of ``table`` without publishing it yet."""
        current = self.current_version(table)
        version = (current[0] + 1) if current else 1
        # A unique folder per attempt: a retried write never collides with an abandoned one.
        path = self._path(f"{table}/v{version:06d}-{uuid.uuid4().hex[:8]}")
        df.write.mode("errorifexists").parquet(path)
        return table, version, path

    def publish(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write every table's new version, then publish them all with one catalog append."""
        written = [self.write_version(name, df) for name, df in tables.items()]
        self.commit_versions(written)
        return {name: self.spark.read.parquet(path) for name, _, path in written}

    def commit_versions(self, written: list[tuple[str, int, str]]) -> None:
        """Publish versions written by :meth:`write_version`, all in one catalog append."""
        self._catalog()
        self._append_control(self._catalog_name, written, CATALOG_SCHEMA)
        self._compact_catalog()

    def write_part(self, table: str, df: DataFrame) -> tuple[str, int, str]:
        """Write ``df`` as a new part of a multi-part table, to be committed with other versions.

        A multi-part table is the union of all its committed parts, so it grows by appending
        without rewriting earlier parts, yet each part becomes visible atomically with the
        versions it is committed with.
        """
        return self.write_version(f"{table}#part", df)

    def read_parts(self, table: str, schema: T.StructType) -> DataFrame:
        paths = [
            r["path"] for r in self._catalog() if r["table_name"] == f"{table}#part"
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    # ------------------------------------------------------------------ month-partitioned tables
    def partition_versions(self, table: str) -> dict[str, str | None]:
        """Latest path of every partition of a partitioned table (``None`` for an empty one)."""
        latest: dict[str, tuple[int, str | None]] = {}
        prefix = f"{table}@"
        for r in self._catalog():
            name = r["table_name"]
            if name.startswith(prefix):
                value = name[len(prefix):]
                if value not in latest or r["version"] > latest[value][0]:
                    latest[value] = (r["version"], r["path"])
        return {value: path for value, (_, path) in latest.items()}

    def read_partitions(
        self, table: str, schema: T.StructType, values: list[str] | None = None
    ) -> DataFrame:
        """Rows of a partitioned table, or of the listed partitions only (others are not read)."""
        paths = [
            path
            for value, path in self.partition_versions(table).items()
            if path is not None and (values is None or value in values)
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_partitions(
        self,
        table: str,
        df: DataFrame,
        column: str,
        values: list[str],
        nonempty: set[str] | None = None,
    ) -> list[tuple[str, int, str | None]]:
        """Write new versions of the listed partitions of ``table`` in one job.

        ``df`` holds the complete new rows of exactly those partitions (rows of other partitions
        are not allowed); a listed partition without rows becomes empty.  ``nonempty`` names
        partitions known to receive rows; the written folder is listed only when some listed
        partition is not known either way.  Returns catalog entries to commit together with
        anything else that must publish at the same time.
        """
        folder = self._path(f"{table}/w-{uuid.uuid4().hex[:12]}")
        # Each partition's rows meet first; otherwise every task would write a file for every partition.
        rows = df.withColumn("__part", F.col(column).cast("string")).hint("rebalance", "__part")
        rows.write.partitionBy("__part").parquet(folder)
        known = set(nonempty or ())
        written = known if known >= set(values) else self._written_partitions(folder)
        versions: dict[str, int] = {}
        for r in self._catalog():  # in no order, once it was read from several files
            versions[r["table_name"]] = max(r["version"], versions.get(r["table_name"], 0))
        return [
            (
                f"{table}@{value}",
                versions.get(f"{table}@{value}", 0) + 1,
                f"{folder}/__part={value}" if value in written else None,
            )
            for value in values
        ]

    def _written_partitions(self, folder: str) -> set[str]:
        """Partition values that received files in ``folder`` (one listing job, no data read)."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(folder)
            .select(F.regexp_extract("path", r"__part=([^/]+)/", 1).alias("v"))
            .distinct()
        )
        return {r["v"] for r in files.collect()}

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an append-only table (reports, quarantine)."""
        df.write.mode("append").parquet(self._path(table))

    def read_appended(self, table: str, schema: T.StructType) -> DataFrame:
        return self._read_control(table, schema)

    # ------------------------------------------------------------------ lineage and cutoffs
    def open_lineage(self, table_name: str, cutoff: dt.datetime) -> int:
        """Open a load record for ``table_name`` and return its key (one past the largest)."""
        key = self.last_lineage_key() + 1
        self._append_control("_lineage", [(key, table_name, cutoff, False)], LINEAGE_SCHEMA)
        return key

    def last_lineage_key(self) -> int:
        """The key of the load opened last; 0 before the first."""
        return max((r["lineage_key"] for r in self._rows("_lineage", LINEAGE_SCHEMA)), default=0)

    def lineage(self) -> DataFrame:
        """One row per lineage key: whether its load was completed, and whether it was taken back."""
        return (
            self._read_control("_lineage", LINEAGE_SCHEMA)
            .groupBy("lineage_key", "table_name", "cutoff")
            .agg(F.max("completed").alias("completed"), F.bool_or(F.col("completed").isNull()).alias("taken_back"))
        )

    def _completed_loads(self, table_name: str) -> list[dict]:
        rows = [r for r in self._rows("_lineage", LINEAGE_SCHEMA) if r["table_name"] == table_name]
        taken_back = {r["lineage_key"] for r in rows if r["completed"] is None}
        return [r for r in rows if r["completed"] and r["lineage_key"] not in taken_back]

    def take_back_loads(self, after: int) -> None:
        """Mark all loads with a lineage key above ``after`` as taken back, so their cutoffs don't count."""
        rows = self._rows("_lineage", LINEAGE_SCHEMA)
        marked = {r["lineage_key"] for r in rows if r["completed"] is None}
        loads = {r["lineage_key"]: (r["lineage_key"], r["table_name"], r["cutoff"], None) for r in rows}
        new = [load for key, load in sorted(loads.items()) if key > after and key not in marked]
        if new:
            self._append_control("_lineage", new, LINEAGE_SCHEMA)

    def last_cutoff(self, table_name: str) -> dt.datetime | None:
        """The table's last committed cutoff: the latest cutoff of a completed load."""
        return max((r["cutoff"] for r in self._completed_loads(table_name)), default=None)

    def last_load(self, table_name: str) -> int:
        """The lineage key of the table's last completed load; 0 before the first."""
        return max((r["lineage_key"] for r in self._completed_loads(table_name)), default=0)

    def commit_load(self, table_name: str, cutoff: dt.datetime, lineage_key: int) -> None:
        """Store the load's cutoff and mark its lineage record completed, in one append.

        Called only after the load's data is published; until then the previous cutoff stays in
        force, so a load that stops in between is simply run again.
        """
        self._append_control("_lineage", [(lineage_key, table_name, cutoff, True)], LINEAGE_SCHEMA)

    # ------------------------------------------------------------------ surrogate key counters
    def max_key_issued(self, table_name: str) -> int:
        return max(
            (r["max_key"] for r in self._rows("_key_counters", COUNTER_SCHEMA) if r["table_name"] == table_name),
            default=0,
        )

    def record_max_key(self, table_name: str, max_key: int) -> None:
        self._append_control("_key_counters", [(table_name, int(max_key))], COUNTER_SCHEMA)


def stored(df: DataFrame, table: str) -> DataFrame:
    """Publish ``df`` as ``table`` of a fresh warehouse and return the table as it is stored."""
    spark = df.sparkSession
    return Warehouse(spark, scratch_path(spark, "warehouse")).publish({table: df})[table]
