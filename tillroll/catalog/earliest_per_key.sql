SELECT stock_code, invoice_date, description FROM (
    SELECT stock_code, invoice_date, description,
           row_number() OVER (PARTITION BY stock_code
                              ORDER BY invoice_date ASC NULLS FIRST, description ASC NULLS LAST) AS r
    FROM raw_events WHERE stock_code IS NOT NULL)
WHERE r = 1
