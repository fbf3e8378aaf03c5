"""Raw source tables with declared schemas, and the Parquet warehouse store."""
