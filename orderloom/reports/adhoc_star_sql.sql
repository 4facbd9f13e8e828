-- Sales by year, country, product type and currency.
SELECT year(payment_date)::INTEGER AS payment_year,
       trim(lower(delivery_country), ' ') AS country_key,
       trim(lower(product_type), ' ') AS type_key, currency, count(*) AS fact_count,
       sum(product_quantity)::BIGINT AS quantity, sum(total_price) AS revenue,
       count(DISTINCT trim(lower(client_name), ' ')) AS client_count
FROM fact_orders
JOIN dim_delivery_details USING (delivery_id)
JOIN dim_product_details USING (product_id)
JOIN dim_payment_details USING (payment_id)
GROUP BY 1, 2, 3, 4
