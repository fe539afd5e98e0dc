SELECT ingested_at, source_file, source_row_number, description, description IS NULL AS is_missing_description FROM raw_events
