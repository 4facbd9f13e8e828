-- Row counts without the last accepted batch, and with it.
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
stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
seen AS (
    SELECT DISTINCT load_date, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM accepted
),
listed AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
prices AS (
    SELECT load_date, trim(lower(product_name), ' ') AS product_key, max(unit_price) AS price
    FROM accepted GROUP BY ALL
),
codes AS (
    SELECT load_date, min(payment_billing_code) AS code FROM accepted
    GROUP BY load_date, trim(lower(payment_billing_code), ' '), trim(lower(payment_type), ' '),
             payment_date
),
opened AS (
    SELECT client_key, address_key, postcode_key, min(load_date) AS opened_on
    FROM seen ANTI JOIN stored USING (client_key, address_key, postcode_key) GROUP BY ALL
),
added (table_name, load_date) AS (
    SELECT 'dim_delivery_details', opened_on FROM opened
    UNION ALL
    SELECT 'dim_product_details', min(load_date)
    FROM prices ANTI JOIN listed USING (product_key) GROUP BY product_key
    UNION ALL
    SELECT 'dim_payment_details', min(load_date)
    FROM codes ANTI JOIN dim_payment_details ON code = payment_billing_code GROUP BY code
    UNION ALL
    SELECT 'fact_orders', min(load_date)
    FROM accepted ANTI JOIN fact_orders USING (order_number) GROUP BY order_number
),
before (table_name, stored_rows) AS (
    SELECT 'dim_delivery_details', count(*) FROM dim_delivery_details
    UNION ALL SELECT 'dim_product_details', count(*) FROM dim_product_details
    UNION ALL SELECT 'dim_payment_details', count(*) FROM dim_payment_details
    UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
),
counts AS (
    SELECT table_name, stored_rows, count(load_date) AS by_all,
           count(*) FILTER (load_date < (SELECT max(load_date) FROM accepted)) AS by_earlier
    FROM before LEFT JOIN added USING (table_name) GROUP BY 1, 2
)
SELECT unnest(['stopped', 'restarted']) AS phase, table_name,
       stored_rows + unnest([by_earlier, by_all]) AS row_count
FROM counts
