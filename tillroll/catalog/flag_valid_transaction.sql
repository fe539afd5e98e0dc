SELECT ingested_at, source_file, source_row_number,
       coalesce(quantity >= 0 AND unit_price > 0 AND customer_id IS NOT NULL AND description IS NOT NULL, false)
           AS is_valid_transaction
FROM raw_events
