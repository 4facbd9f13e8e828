-- Where each stored row is once the facts paid before 2022 have moved.
WITH moved AS (
    FROM fact_orders SEMI JOIN (FROM dim_payment_details WHERE payment_date < DATE '2022-01-01')
    USING (payment_id)
)
SELECT 'fact_orders' AS table_name, order_number AS row_key,
       order_number NOT IN (SELECT order_number FROM moved) AS in_live,
       order_number IN (SELECT order_number FROM moved) AS in_archive
FROM fact_orders
UNION ALL
SELECT 'dim_payment_details', payment_id::VARCHAR,
       payment_id NOT IN (SELECT payment_id FROM moved), payment_id IN (SELECT payment_id FROM moved)
FROM dim_payment_details
UNION ALL
SELECT 'dim_product_details', product_id::VARCHAR, true, product_id IN (SELECT product_id FROM moved)
FROM dim_product_details
UNION ALL
SELECT 'dim_delivery_details', delivery_id::VARCHAR, true,
       delivery_id IN (SELECT delivery_id FROM moved)
FROM dim_delivery_details
