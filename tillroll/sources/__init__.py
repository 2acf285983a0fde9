"""Readers and writers: Parquet layers, spreadsheet exports and JDBC publishing."""
