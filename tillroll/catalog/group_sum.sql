SELECT invoice_no, sum(quantity * unit_price) AS total_value, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM raw_events WHERE invoice_no IS NOT NULL GROUP BY invoice_no
