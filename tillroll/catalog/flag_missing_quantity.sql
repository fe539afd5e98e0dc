SELECT ingested_at, source_file, source_row_number, quantity, quantity IS NULL AS is_missing_quantity FROM raw_events
