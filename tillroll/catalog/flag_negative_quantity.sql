SELECT ingested_at, source_file, source_row_number, quantity, coalesce(quantity < 0, false) AS is_negative_quantity, quantity < 0 AS is_negative_quantity_legacy FROM raw_events
