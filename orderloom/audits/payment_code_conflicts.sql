-- Billing codes with several spellings, types or dates.
SELECT trim(lower(payment_billing_code), ' ') AS billing_key,
       count(DISTINCT payment_billing_code) AS spelling_count,
       count(DISTINCT trim(lower(payment_type), ' ')) AS type_count,
       count(DISTINCT payment_date) AS date_count,
       min(payment_date) AS first_date, max(payment_date) AS last_date,
       count(line_id) AS line_count, count(payment_id) AS stored_count
FROM (FROM order_lines UNION ALL BY NAME FROM dim_payment_details)
WHERE payment_billing_code IS NOT NULL
GROUP BY 1 HAVING greatest(spelling_count, type_count, date_count) > 1
