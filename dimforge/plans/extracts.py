"""Keep a versioned dimension current from full extracts that carry no change times.

A full extract says what exists now, so what changed, what is new and what has gone shows only in
comparison with the last one. Members are dealt to buckets by their key, and each bucket's rows are summed
up in a digest. Buckets with equal digests are skipped: neither read nor written again. In the others,
changed and deleted members are closed, and changed, new and returning ones get a new open row.

Open rows are partitioned by bucket. Closed rows never change and are appended, one part for each
extract. Both are published together, so an extract that is loaded again changes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import OPEN_END, ts_lit
from dimforge.sources.warehouse import Warehouse

_BUCKET = "bucket"
_HASHES = ["hash_a", "hash_b"]  # two 64-bit hashes of a row


@dataclass(frozen=True)
class ExtractedDimension:
    """A dimension's table, business key and attributes; ``buckets`` must not change once it is loaded."""

    table: str
    key: str
    schema: T.StructType
    buckets: int = 32

    @property
    def stored_schema(self) -> T.StructType:
        more = [(_BUCKET, T.StringType()), *((h, T.LongType()) for h in _HASHES), ("valid_from", T.TimestampNTZType())]
        return T.StructType([*self.schema.fields, *(T.StructField(*f) for f in more)])

    @property
    def closed_schema(self) -> T.StructType:
        more = [("valid_from", T.TimestampNTZType()), ("valid_to", T.TimestampNTZType()), ("closed_by", T.StringType())]
        return T.StructType([*self.schema.fields, *(T.StructField(*f) for f in more)])

    def prepared(self, extract: DataFrame) -> DataFrame:
        """One row for each key, with its bucket and hashes.

        Rows without a key are left out. Of different rows with one key, the one that sorts last counts.
        """
        rest = [c for c in self.schema.names if c != self.key]
        rows = extract.filter(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max(F.struct(*rest)).alias("row"))
        # Hashes skip nulls, so each value comes with whether it is there.
        parts = [x for c in self.schema.names for x in (F.col(c), F.col(c).isNull())]
        return rows.select(self.key, "row.*").select(
            *self.schema.names, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("string").alias(_BUCKET),
            F.xxhash64(*parts).alias(_HASHES[0]), F.xxhash64(F.lit(1), *parts).alias(_HASHES[1]),
        )


def changed_buckets(old: DataFrame, new: DataFrame) -> dict[str, bool]:
    """Buckets whose rows differ, and whether ``new`` has rows in them; one small row each reaches the driver."""
    sides = old.select(_BUCKET, *_HASHES, F.lit(-1).alias("side")).unionByName(new.select(_BUCKET, *_HASHES, F.lit(1).alias("side")))
    # Sums of the hashes do not depend on the order of rows; as decimals they cannot overflow.
    signed = [F.sum(F.col(h).cast("decimal(20,0)") * F.col("side")).alias(h) for h in _HASHES]
    found = sides.groupBy(_BUCKET).agg(*signed, F.sum("side").alias("rows"), F.count_if(F.col("side") > 0).alias("new"))
    differs = " or ".join(f"{c} <> 0" for c in (*_HASHES, "rows"))
    return {r[0]: r[1] > 0 for r in found.filter(differs).select(_BUCKET, "new").collect()}


def load_extract(warehouse: Warehouse, dimension: ExtractedDimension, extract: DataFrame, taken: dt.datetime) -> list[str]:
    """Bring the dimension to the state of ``extract``, taken at ``taken``; returns the buckets that changed.

    Extracts must come in the order of their times: an older one than the last is refused.
    """
    last = warehouse.last_cutoff(dimension.table)
    if last is not None and taken < last:
        raise ValueError(f"the extract of {taken} is older than the last one loaded, of {last}")
    key, names = dimension.key, dimension.schema.names
    new = dimension.prepared(extract)
    buckets = changed_buckets(warehouse.read_partitions(dimension.table, dimension.stored_schema), new)
    if buckets:
        new = new.filter(F.col(_BUCKET).isin(sorted(buckets)))
        old = warehouse.read_partitions(dimension.table, dimension.stored_schema, sorted(buckets))
        same = F.lit(True)
        for c in names:
            same &= F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
        # Extracts compress well, so one whose files look small enough to broadcast may fill the driver's memory.
        matched = lambda a, b: a.join(b.hint("merge"), F.col(f"new.{key}") == F.col(f"old.{key}"), "left")
        opened = matched(new.alias("new"), old.alias("old")).select(
            "new.*", F.when(same, F.col("old.valid_from")).otherwise(ts_lit(taken)).alias("valid_from")
        )
        gone = F.col(f"new.{key}").isNull()
        closed = matched(old.alias("old"), new.alias("new")).filter(gone | ~same).select(
            *[f"old.{c}" for c in names], "old.valid_from", ts_lit(taken).alias("valid_to"),
            F.when(gone, F.lit("deletion")).otherwise(F.lit("change")).alias("closed_by"),
        )
        filled = {b for b, some in buckets.items() if some}
        warehouse.commit_versions([
            warehouse.write_part(dimension.table, closed),
            *warehouse.write_partitions(dimension.table, opened.hint("rebalance", _BUCKET), _BUCKET, sorted(buckets), nonempty=filled),
        ])
    warehouse.commit_load(dimension.table, taken, warehouse.last_lineage_key() + 1)
    return sorted(buckets)


def read_extracted(warehouse: Warehouse, dimension: ExtractedDimension) -> DataFrame:
    """All versions: the attributes, valid_from, valid_to and closed_by (null while the row is open)."""
    opened = warehouse.read_partitions(dimension.table, dimension.stored_schema)
    opened = opened.withColumns({"valid_to": ts_lit(OPEN_END), "closed_by": F.lit(None).cast("string")})
    return warehouse.read_parts(dimension.table, dimension.closed_schema).unionByName(opened.select(*dimension.closed_schema.names))
