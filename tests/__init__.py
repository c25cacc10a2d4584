"""Tests for the poolgauge library."""
