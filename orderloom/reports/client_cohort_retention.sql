-- Active clients by cohort and months since its start.
WITH active AS (
    SELECT DISTINCT trim(lower(client_name), ' ') AS client_key,
           date_trunc('month', payment_date)::DATE AS month_start
    FROM fact_orders
    JOIN dim_delivery_details USING (delivery_id)
    JOIN dim_payment_details USING (payment_id)
    WHERE payment_date IS NOT NULL
),
clients AS (
    SELECT client_key, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM active GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(*) AS active_clients, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN clients USING (client_key) GROUP BY 1, 2, 4
