"""Readers and writers for input tables, the history, CSV files and scratch space."""
