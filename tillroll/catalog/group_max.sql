SELECT customer_id, max(country) AS country FROM raw_events WHERE customer_id IS NOT NULL GROUP BY customer_id
