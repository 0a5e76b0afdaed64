"""Readers and writers: raw tables, published files, the warehouse, CSV and JDBC."""
