"""Readers and writers for typed files, versioned Parquet tables, storage layouts and JDBC."""
