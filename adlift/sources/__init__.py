"""Readers and writers: raw Parquet extracts, CSV extracts and reports,
warehouse tables and JDBC."""
