SELECT invoice_no AS value, count(*) AS occurrences
FROM raw_events WHERE invoice_no IS NOT NULL GROUP BY invoice_no HAVING count(*) > 1
