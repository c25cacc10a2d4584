"""Intermediate steps of the larger jobs, for tracing the lineage of a result."""
