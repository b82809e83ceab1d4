"""Readers and writers: Parquet tables, JDBC relations, HTTP fetches and catalog sinks."""
