"""Storage-capacity analytics on Spark: snapshots, inventories, reports and forecasts."""

__version__ = "0.1.0"
