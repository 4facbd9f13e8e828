-- Monthly revenue per product type, year to date and a year before.
WITH months AS (
    SELECT trim(lower(product_type), ' ') AS type_key, currency,
           date_trunc('month', payment_date)::DATE AS month_start,
           count(*) AS fact_count, sum(total_price) AS revenue
    FROM fact_orders
    JOIN dim_product_details USING (product_id)
    JOIN dim_payment_details USING (payment_id)
    WHERE payment_date IS NOT NULL GROUP BY ALL
)
SELECT m.*, sum(m.revenue) OVER (
           PARTITION BY m.type_key, m.currency, year(m.month_start) ORDER BY m.month_start
       ) AS year_to_date, b.revenue AS year_before
FROM months m LEFT JOIN months b
    ON b.type_key IS NOT DISTINCT FROM m.type_key AND b.currency = m.currency
    AND b.month_start + INTERVAL 1 YEAR = m.month_start
