"""As-of lookup: for each left row, the latest right row of the same key at or before its time.

A join on the key with a time-range condition would pair every left row with every version of its
key before filtering, which explodes when one key holds many versions.  Instead both sides are
unioned and range-partitioned on (key, time), so even a very hot key is spread over many tasks;
each partition is then scanned once in order, carrying the latest right row forward (Arrow
batches, vectorised).  The only cross-partition state is the last right row of each partition:
one small row per partition is collected and handed to the next partitions.  The sorted union is
checkpointed so that this state and the scan see identical partitions even after a lost executor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.session import checkpoint_dir

_K, _T, _SIDE, _PART = "__asof_key", "__asof_time", "__asof_side", "__asof_part"


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    right_columns: Sequence[str],
    prefix: str = "match_",
) -> DataFrame:
    """Left rows plus ``prefix + c`` for each right column of the matched right row (or nulls).

    A right row matches a left row when the keys are equal and ``right_time <= left_time``; the
    latest such right row wins (ties keep the last one in the right side's order).  Right rows with
    a null key or time are ignored; left rows with a null key or time match nothing.
    """
    spark = left.sparkSession
    checkpoint_dir(spark)
    left_cols = left.columns
    out_right = [f"{prefix}{c}" for c in right_columns]
    lsch = {f.name: f.dataType for f in left.schema.fields}
    rsch = {f.name: f.dataType for f in right.schema.fields}

    lpart = left.select(
        F.col(left_key).cast("bigint").alias(_K),
        F.col(left_time).alias(_T),
        F.lit(1).cast("byte").alias(_SIDE),
        *[F.col(c).alias(f"l_{c}") for c in left_cols],
        *[F.lit(None).cast(rsch[c]).alias(f"r_{c}") for c in right_columns],
    )
    rpart = right.filter(F.col(right_key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(right_key).cast("bigint").alias(_K),
        F.col(right_time).alias(_T),
        F.lit(0).cast("byte").alias(_SIDE),
        *[F.lit(None).cast(lsch[c]).alias(f"l_{c}") for c in left_cols],
        *[F.col(c).alias(f"r_{c}") for c in right_columns],
    )
    order = [F.col(_K), F.col(_T), F.col(_SIDE)]
    union = lpart.unionByName(rpart)
    frozen = union.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)

    # Last right row of every partition (one row each), then the carry into each partition.
    tails = (
        frozen.filter(F.col(_SIDE) == 0)
        .groupBy(F.spark_partition_id().alias("p"))
        .agg(
            F.max_by(
                F.struct(F.col(_K), *[F.col(f"r_{c}") for c in right_columns]),
                F.struct(F.col(_K), F.col(_T)),
            ).alias("tail")
        )
        .collect()
    )
    last_by_part = {r["p"]: r["tail"].asDict() for r in tails}
    carry_in: dict[int, dict] = {}
    running = None
    n_parts = (max(last_by_part) + 2) if last_by_part else 1
    for p in range(max(n_parts, frozen.rdd.getNumPartitions())):
        carry_in[p] = running
        if p in last_by_part:
            running = last_by_part[p]

    r_types = [(f"r_{c}", rsch[c]) for c in right_columns]
    out_schema = T.StructType(
        [T.StructField(c, lsch[c], True) for c in left_cols]
        + [T.StructField(o, rsch[c], True) for o, c in zip(out_right, right_columns)]
    )
    arrow_r_types = {
        name: _arrow_type(dtype) for name, dtype in r_types
    }
    arrow_r_types[_K] = pa.int64()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry, begun = None, False
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            if not begun:
                begun = True
                start = carry_in.get(tbl.column(_PART)[0].as_py())
                if start is not None:
                    carry = pa.table(
                        {
                            name: pa.array([start[name]], type=arrow_r_types[name])
                            for name in [_K, *[n for n, _ in r_types]]
                        }
                    )
            side = tbl.column(_SIDE).to_numpy(zero_copy_only=False)
            keys = tbl.column(_K)
            n = tbl.num_rows
            # Right-side columns, with the carried row placed at position n (index -1 means none).
            rk = pa.concat_arrays(
                [keys.combine_chunks(), carry.column(_K).combine_chunks() if carry is not None
                 else pa.array([None], type=pa.int64())]
            )
            rcols = {}
            for name, _ in r_types:
                tail = (
                    carry.column(name).combine_chunks()
                    if carry is not None
                    else pa.array([None], type=arrow_r_types[name])
                )
                rcols[name] = pa.concat_arrays([tbl.column(name).combine_chunks().cast(arrow_r_types[name]), tail])
            pos = np.where(side == 0, np.arange(n), -1)
            last = np.maximum.accumulate(pos) if n else pos
            idx = np.where(last < 0, n, last)  # fall back to the carried row
            is_left = side == 1
            li = np.nonzero(is_left)[0]
            take_idx = pa.array(idx[li], type=pa.int64())
            matched_key = pc.take(rk, take_idx)
            left_key_vals = pc.take(keys.combine_chunks(), pa.array(li, type=pa.int64()))
            ok = pc.fill_null(pc.equal(matched_key, left_key_vals), False)
            out = {}
            for c in left_cols:
                out[c] = pc.take(tbl.column(f"l_{c}").combine_chunks(), pa.array(li, type=pa.int64()))
            for o, (name, _) in zip(out_right, r_types):
                vals = pc.take(rcols[name], take_idx)
                out[o] = pc.if_else(ok, vals, pa.nulls(len(li), type=vals.type))
            # The latest right row of this batch becomes the carry for the next batch.
            rights = np.nonzero(side == 0)[0]
            if len(rights):
                j = int(rights[-1])
                carry = pa.table(
                    {_K: keys.combine_chunks().slice(j, 1),
                     **{name: rcols[name].slice(j, 1) for name, _ in r_types}}
                )
            if len(li):
                yield pa.RecordBatch.from_pydict(out)

    # The task's own partition number differs from this one when the result is part of a union.
    return frozen.withColumn(_PART, F.spark_partition_id()).mapInArrow(scan, out_schema)


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    if isinstance(dtype, T.LongType):
        return pa.int64()
    if isinstance(dtype, T.IntegerType):
        return pa.int32()
    if isinstance(dtype, T.ShortType):
        return pa.int16()
    if isinstance(dtype, T.ByteType):
        return pa.int8()
    if isinstance(dtype, T.BooleanType):
        return pa.bool_()
    if isinstance(dtype, T.DoubleType):
        return pa.float64()
    if isinstance(dtype, T.StringType):
        return pa.string()
    if isinstance(dtype, T.BinaryType):
        return pa.binary()
    if isinstance(dtype, T.DateType):
        return pa.date32()
    if isinstance(dtype, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dtype, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dtype, T.DecimalType):
        return pa.decimal128(dtype.precision, dtype.scale)
    raise TypeError(f"unsupported type for as-of lookup: {dtype}")
