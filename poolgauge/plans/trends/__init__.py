"""Growth trend analysis and forecast reliability."""
