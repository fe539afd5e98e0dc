SELECT DISTINCT stock_code, description FROM raw_events
