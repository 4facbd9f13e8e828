-- Revenue per payment week, catalogue type and currency.
WITH listed AS (
    SELECT trim(lower(product_name), ' ') AS product_key, trim(lower(product_type), ' ') AS type_key
    FROM dim_product_details
    QUALIFY row_number() OVER (PARTITION BY product_key ORDER BY product_id) = 1
)
SELECT date_trunc('week', payment_date)::DATE AS week_start, type_key, currency,
       count(*) AS line_count, sum(total_price) AS revenue
FROM order_lines LEFT JOIN listed ON trim(lower(product_name), ' ') = product_key
WHERE payment_date IS NOT NULL AND total_price IS NOT NULL GROUP BY ALL
