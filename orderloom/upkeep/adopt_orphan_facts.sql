-- The ids that facts point at and no dimension row has.
SELECT 'dim_delivery_details' AS table_name, delivery_id AS row_id, count(*) AS fact_count
FROM fact_orders ANTI JOIN dim_delivery_details USING (delivery_id) GROUP BY ALL
UNION ALL
SELECT 'dim_product_details', product_id, count(*)
FROM fact_orders ANTI JOIN dim_product_details USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'dim_payment_details', payment_id, count(*)
FROM fact_orders ANTI JOIN dim_payment_details USING (payment_id) GROUP BY ALL
