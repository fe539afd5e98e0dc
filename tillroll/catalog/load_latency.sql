SELECT load_date,
       CAST(date_diff('day', CAST(invoice_date AS DATE), CAST(ingested_at AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS "rows"
FROM raw_events
WHERE invoice_date IS NOT NULL AND ingested_at IS NOT NULL
GROUP BY 1, 2
