"""Sketches and machine learning models."""
