-- The ten best-selling products of each type and year.
WITH sold AS (
    SELECT year(payment_date)::INTEGER AS payment_year, trim(lower(product_type), ' ') AS type_key,
           product_id, product_name, sum(product_quantity)::BIGINT AS quantity
    FROM fact_orders
    JOIN dim_product_details USING (product_id)
    JOIN dim_payment_details USING (payment_id)
    WHERE payment_date IS NOT NULL GROUP BY ALL
)
SELECT payment_year, type_key, (row_number() OVER (
           PARTITION BY payment_year, type_key ORDER BY quantity DESC, product_id
       ))::INTEGER AS product_rank, product_id, product_name, quantity
FROM sold QUALIFY product_rank <= 10
