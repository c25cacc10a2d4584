"""Usage forecasts and fill dates."""
