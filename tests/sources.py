"""Write small hand-made source tables with the declared schemas."""

from __future__ import annotations

import os

from dimforge.sources.tables import SOURCE_SCHEMAS

EMPTY_OK = list(SOURCE_SCHEMAS)


def write_sources(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every source table (missing ones empty) as ``<folder>/<name>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
