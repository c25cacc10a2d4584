SELECT name, rate_offset, max_total_mb, filled_date FROM fill_dates
