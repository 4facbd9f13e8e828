-- Payments, revenue and share of each payment type by month.
WITH mix AS (
    SELECT date_trunc('month', payment_date)::DATE AS month_start, currency,
           trim(lower(payment_type), ' ') AS type_key,
           count(DISTINCT payment_id) AS payment_count, sum(total_price) AS revenue
    FROM fact_orders JOIN dim_payment_details USING (payment_id) GROUP BY ALL
)
SELECT *,
       payment_count / sum(payment_count) OVER (PARTITION BY month_start, currency) AS payment_share
FROM mix
