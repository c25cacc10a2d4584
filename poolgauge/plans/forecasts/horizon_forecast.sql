SELECT name, months, forecast_timestamp, forecasted_space FROM projections
