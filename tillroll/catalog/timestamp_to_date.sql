SELECT invoice_date, CAST(invoice_date AS DATE) AS event_date FROM raw_events
