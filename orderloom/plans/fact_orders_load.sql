-- The fact table after all complete lines are loaded as one batch.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
lines AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key,
           trim(lower(product_name), ' ') AS product_key,
           trim(lower(payment_billing_code), ' ') AS billing_key
    FROM complete
),
stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
deliveries AS (
    SELECT client_key, address_key, postcode_key, min(delivery_id) AS delivery_id
    FROM stored GROUP BY ALL
    UNION ALL
    SELECT client_key, address_key, postcode_key, (SELECT coalesce(max(delivery_id), 0) FROM stored)
               + row_number() OVER (ORDER BY address_key, postcode_key, client_key)
    FROM lines ANTI JOIN stored USING (client_key, address_key, postcode_key) GROUP BY 1, 2, 3
),
listed AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
products AS (
    SELECT product_key, product_id, unit_price FROM listed
    UNION ALL
    SELECT product_key, (SELECT coalesce(max(product_id), 0) FROM listed)
               + row_number() OVER (ORDER BY product_key), NULL
    FROM lines ANTI JOIN listed USING (product_key) GROUP BY 1
),
firsts AS (
    FROM lines ANTI JOIN fact_orders USING (order_number)
    JOIN deliveries USING (client_key, address_key, postcode_key)
    JOIN (SELECT product_key, min(product_id) AS product_id FROM products GROUP BY 1)
        USING (product_key)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date, line_id) = 1
),
offers AS (
    SELECT payment_billing_code, payment_type, payment_date,
           trim(lower(payment_billing_code), ' ') AS billing_key,
           trim(lower(payment_type), ' ') AS type_key
    FROM complete WHERE payment_billing_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY billing_key, type_key, payment_date
        ORDER BY payment_billing_code, payment_type) = 1
),
taken AS (
    FROM offers ANTI JOIN dim_payment_details USING (payment_billing_code)
    QUALIFY row_number() OVER (
        PARTITION BY payment_billing_code
        ORDER BY type_key NULLS FIRST, payment_date NULLS FIRST) = 1
),
payments AS (
    FROM dim_payment_details
    UNION ALL
    SELECT (SELECT coalesce(max(payment_id), 0) FROM dim_payment_details) + row_number() OVER (
               ORDER BY billing_key, type_key NULLS FIRST, payment_date NULLS FIRST),
           payment_billing_code, payment_type, payment_date
    FROM taken
)
SELECT * FROM fact_orders
UNION ALL
SELECT order_number, delivery_id, product_id, min(payment_id),
       total_price, currency, product_quantity
FROM firsts JOIN payments p ON trim(lower(p.payment_billing_code), ' ') = billing_key
GROUP BY ALL
