"""Readers and writers for the marketplace tables."""

from .tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]

from .csv import read_source_csv, write_source_csv

__all__ += ["read_source_csv", "write_source_csv"]
