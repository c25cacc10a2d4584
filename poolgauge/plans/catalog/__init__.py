"""The live alias catalog and file list."""
