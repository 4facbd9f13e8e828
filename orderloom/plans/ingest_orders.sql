-- Every fact after the accepted batches are loaded in turn.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
batches AS (
    SELECT l.load_date, count(*) AS line_count,
           count(DISTINCT c.order_number) = count(*) AS accepted
    FROM order_lines l LEFT JOIN complete c USING (line_id)
    GROUP BY ALL
),
accepted AS (
    SELECT * FROM order_lines WHERE load_date IN (SELECT load_date FROM batches WHERE accepted)
),
lines AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key,
           trim(lower(product_name), ' ') AS product_key,
           trim(lower(payment_billing_code), ' ') AS billing_key
    FROM accepted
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
               + row_number() OVER (ORDER BY min(load_date), address_key, postcode_key, client_key)
    FROM lines ANTI JOIN stored USING (client_key, address_key, postcode_key) GROUP BY 1, 2, 3
),
listed AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
products AS (
    SELECT product_key, product_id, unit_price FROM listed
    UNION ALL
    SELECT product_key, (SELECT coalesce(max(product_id), 0) FROM listed)
               + row_number() OVER (ORDER BY min(load_date), product_key), NULL
    FROM lines ANTI JOIN listed USING (product_key) GROUP BY 1
),
offers AS (
    SELECT load_date, billing_key, trim(lower(payment_type), ' ') AS type_key, payment_date,
           min(payment_billing_code) AS payment_billing_code
    FROM lines GROUP BY ALL
),
payments AS (
    SELECT payment_id, payment_billing_code FROM dim_payment_details
    UNION ALL
    SELECT (SELECT coalesce(max(payment_id), 0) FROM dim_payment_details)
               + row_number() OVER (ORDER BY min((load_date, billing_key, type_key, payment_date))),
           payment_billing_code
    FROM offers ANTI JOIN dim_payment_details USING (payment_billing_code) GROUP BY 2
),
firsts AS (
    FROM lines ANTI JOIN fact_orders USING (order_number)
    JOIN deliveries USING (client_key, address_key, postcode_key)
    JOIN (SELECT product_key, min(product_id) AS product_id FROM products GROUP BY 1)
        USING (product_key)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date, line_id) = 1
),
prices AS (
    SELECT product_key, first(unit_price ORDER BY load_date DESC, unit_price DESC) AS last_price
    FROM lines GROUP BY 1
),
facts AS (
    SELECT order_number, delivery_id, product_id,
           trim(lower(payment_billing_code), ' ') AS billing_key,
           total_price, currency, product_quantity
    FROM fact_orders LEFT JOIN payments USING (payment_id)
    UNION ALL
    SELECT order_number, delivery_id, product_id, billing_key,
           total_price, currency, product_quantity
    FROM firsts
)
SELECT facts.*, coalesce(last_price, unit_price) AS unit_price
FROM facts LEFT JOIN products USING (product_id) LEFT JOIN prices USING (product_key)
