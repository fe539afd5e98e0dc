SELECT ingested_at, preview_rank, invoice_no, source_file, source_row_number, load_date FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY ingested_at ORDER BY source_file, source_row_number) AS INTEGER) AS preview_rank
    FROM raw_events)
WHERE preview_rank <= 3
