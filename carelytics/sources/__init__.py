"""Readers and writers: Parquet tables, JSON document collections, COPY dumps, JSON exports, JDBC."""
