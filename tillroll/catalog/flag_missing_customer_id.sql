SELECT ingested_at, source_file, source_row_number, customer_id, customer_id IS NULL AS is_missing_customer_id FROM raw_events
