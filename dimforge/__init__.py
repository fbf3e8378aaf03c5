"""dimforge: dimensional data-warehouse loads expressed as Spark DataFrame jobs.

Sub-packages:

* ``sources``   declared source schemas and the Parquet warehouse store with its control tables
* ``functions`` column expressions (calendar attributes, text keys, money arithmetic, hashing)
* ``operators`` reusable distributed operators (ordered surrogate keys, tiling, as-of lookup,
  data-quality checks)
* ``plans``     the warehouse jobs themselves: star schema, ledger reports, incremental loads, payroll
* ``streaming`` Structured Streaming versions of the ledger and change-feed jobs
* ``jobs``      one ``(spark, source_dir) -> DataFrame`` entry point per named query
"""

__version__ = "0.1.0"
