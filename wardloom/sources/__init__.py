"""Reading and writing: table schemas, Parquet and CSV sources, sinks and shared storage."""
