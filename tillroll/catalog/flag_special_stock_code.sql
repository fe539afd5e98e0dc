SELECT ingested_at, source_file, source_row_number, stock_code, stock_code IN ('POST', 'M', 'DOT', 'D', 'C2') AS is_special_stock_code FROM raw_events
