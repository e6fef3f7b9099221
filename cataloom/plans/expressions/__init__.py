"""Dependency and lineage reports for formulas and query code."""
