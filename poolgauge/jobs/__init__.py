"""Batch write jobs: collection, exports, loads, merges and maintenance. All are safe to rerun."""
