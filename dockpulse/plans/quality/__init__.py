"""Data quality checks for warehouse tables, ingestion runs and station snapshots."""
