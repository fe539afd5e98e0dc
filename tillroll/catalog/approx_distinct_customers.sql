SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(DISTINCT replace(trim(customer_id, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) || chr(160)), '.0', '')) AS approx_customers
FROM raw_events
WHERE invoice_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY 1
