"""Readers and writers for raw CSV folders, input tables and partitioned Parquet tables on any Hadoop URI."""
