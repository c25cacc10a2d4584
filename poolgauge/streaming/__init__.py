"""Streaming jobs that incrementally update tables as readings, file rows and report files arrive."""
