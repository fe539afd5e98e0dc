SELECT InvoiceNo AS invoice_no, StockCode AS stock_code, Description AS description,
       CAST(trunc(CAST(trim(Quantity, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DECIMAL(38,9))) AS BIGINT) AS quantity, ts AS invoice_date, CASE WHEN regexp_matches(trim(UnitPrice, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN CAST(trim(UnitPrice, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)) AS DOUBLE) END AS unit_price,
       CustomerID AS customer_id, Country AS country,
       TIMESTAMP '2024-01-02 06:00:00' AS ingested_at, source_file, sheet_row AS source_row_number, DATE '2024-01-02' AS load_date
FROM (SELECT *, CASE WHEN regexp_full_match(InvoiceDate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') END AS ts FROM landing_rows)
WHERE ts >= TIMESTAMP '2023-12-05 00:00:00' AND ts < TIMESTAMP '2023-12-06 00:00:00'
