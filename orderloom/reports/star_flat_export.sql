-- The star schema as one wide table.
SELECT order_number, total_price, currency, product_quantity,
       client_name, delivery_address, delivery_postcode, delivery_city, delivery_country,
       most_recent, product_name, product_type, unit_price,
       payment_billing_code, payment_type, payment_date,
       coalesce(strftime(payment_date, '%Y-%m'), 'unknown') AS payment_month
FROM fact_orders
LEFT JOIN dim_delivery_details USING (delivery_id)
LEFT JOIN dim_product_details USING (product_id)
LEFT JOIN dim_payment_details USING (payment_id)
