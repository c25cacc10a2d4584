"""File and database history."""
