"""Ingestion of legacy report files."""
