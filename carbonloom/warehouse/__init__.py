"""The bronze, silver and gold layers, stored as Parquet tables in the Spark catalog."""
