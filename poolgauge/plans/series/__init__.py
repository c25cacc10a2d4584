"""Pool time series."""
