SELECT quantity, unit_price, quantity * unit_price AS line_value FROM raw_events
