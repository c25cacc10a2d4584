"""History table creation and snapshot collection."""
