"""Named queries: one ``(spark, source_dir) -> DataFrame`` function per query."""
