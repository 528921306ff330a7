"""Readers and writers: Parquet inputs, the JSON feed, the CSV sheet, stored tables and JDBC."""
