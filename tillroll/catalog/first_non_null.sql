SELECT stock_code, invoice_date, description,
       (min(CASE WHEN description IS NOT NULL
                 THEN {'dated': invoice_date IS NOT NULL,
                       'at': coalesce(invoice_date, TIMESTAMP '0001-01-01 00:00:00'),
                       'text': description} END)
            OVER (PARTITION BY stock_code ORDER BY invoice_date ASC NULLS FIRST
                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)).text AS first_description
FROM raw_events
WHERE stock_code IS NOT NULL
