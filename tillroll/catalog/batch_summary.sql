SELECT ingested_at, source_file, CAST(invoice_date AS DATE) AS event_date, max(load_date) AS load_date,
       count(*) AS row_count, min(invoice_date) AS first_invoice_at, max(invoice_date) AS last_invoice_at
FROM raw_events
GROUP BY 1, 2, 3
