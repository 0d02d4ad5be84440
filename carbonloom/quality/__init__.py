"""Read-only data quality checks for API calls, documents and warehouse layers."""
