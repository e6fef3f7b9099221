"""Readers and writers for input tables, folders, the catalog and databases."""
