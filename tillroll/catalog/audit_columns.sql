SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       TIMESTAMP '2024-01-02 06:00:00' AS ingested_at,
       '/exports/manual/invoice_lines_reload.xlsx' AS source_file,
       DATE '2024-01-02' AS load_date
FROM raw_events
