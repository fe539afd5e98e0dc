WITH measured AS (
    SELECT load_date,
           CAST(count(*) AS DOUBLE) AS "rows",
           count(*) FILTER (quantity < 0) / count(*) AS negative_quantity,
           count(*) FILTER (customer_id IS NULL) / count(*) AS missing_customer_id,
           count(*) FILTER (description IS NULL) / count(*) AS missing_description,
           count(*) FILTER (unit_price <= 0) / count(*) AS invalid_price
    FROM raw_events GROUP BY load_date
),
long AS (UNPIVOT measured ON COLUMNS(* EXCLUDE load_date) INTO NAME measure VALUE value)
SELECT a.load_date, a.measure, a.value, avg(b.value) AS expected,
       coalesce(count(b.value) >= 7 AND abs(a.value - avg(b.value)) > 3 * stddev_pop(b.value)
                AND abs(a.value - avg(b.value)) > 1e-9, false) AS alert
FROM long a LEFT JOIN long b ON a.measure = b.measure AND b.load_date < a.load_date
GROUP BY a.load_date, a.measure, a.value
