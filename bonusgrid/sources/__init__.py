"""Readers and writers for tables, archives, CSV files and databases."""
