SELECT invoice_no, stock_code, invoice_date, ingested_at, source_file, source_row_number, count(*) AS copies
FROM raw_events
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         ingested_at, source_file, source_row_number, load_date
HAVING count(*) > 1
