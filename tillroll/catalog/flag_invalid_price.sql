SELECT ingested_at, source_file, source_row_number, unit_price, coalesce(unit_price <= 0, false) AS is_invalid_price FROM raw_events
