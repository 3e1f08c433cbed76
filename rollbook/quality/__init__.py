"""Data quality checks for staging and warehouse tables, since Parquet enforces no constraints."""
