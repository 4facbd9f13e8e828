-- Each line's matches in the stored tables.
WITH lines AS (
    SELECT line_id, order_number, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key,
           trim(lower(product_name), ' ') AS product_key,
           trim(lower(payment_billing_code), ' ') AS billing_key
    FROM order_lines
),
stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
)
SELECT line_id, min(delivery_id) AS delivery_id, min(product_id) AS product_id,
       min(payment_id) AS payment_id,
       count(*) FILTER (delivery_id NOTNULL AND product_id NOTNULL AND payment_id NOTNULL)
           AS join_rows,
       coalesce(order_number IN (SELECT order_number FROM fact_orders), false) AS already_loaded
FROM lines
LEFT JOIN stored USING (client_key, address_key, postcode_key)
LEFT JOIN dim_product_details ON trim(lower(product_name), ' ') = product_key
LEFT JOIN dim_payment_details ON trim(lower(payment_billing_code), ' ') = billing_key
GROUP BY line_id, order_number
