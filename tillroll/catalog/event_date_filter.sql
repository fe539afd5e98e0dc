SELECT * FROM raw_events WHERE invoice_date >= TIMESTAMP '2023-06-01 00:00:00' AND invoice_date < TIMESTAMP '2023-06-02 00:00:00'
