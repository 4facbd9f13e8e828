-- Rows added and changed by loading one batch twice.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
batch AS (SELECT * REPLACE (DATE '2024-07-15' AS load_date) FROM complete),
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
    FROM batch
),
listed AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
prices AS (
    SELECT load_date, trim(lower(product_name), ' ') AS product_key, max(unit_price) AS price
    FROM batch GROUP BY ALL
),
codes AS (
    SELECT load_date, min(payment_billing_code) AS code FROM batch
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
    FROM batch ANTI JOIN fact_orders USING (order_number) GROUP BY order_number
),
ever_current AS (
    SELECT delivery_id, client_key, address_key, postcode_key FROM stored WHERE most_recent = 1
    UNION ALL BY NAME FROM opened
),
contradicted AS (
    SELECT d.*, load_date FROM ever_current d JOIN seen s USING (address_key, postcode_key)
    WHERE s.client_key <> d.client_key
    UNION
    SELECT d.*, load_date FROM ever_current d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
),
events (run_number, table_name, event) AS (
    SELECT 1, table_name, 'added' FROM added
    UNION ALL
    SELECT if(opened_on IS NULL, 1, 2), 'dim_delivery_details', 'changed' FROM contradicted
    UNION ALL
    SELECT 1, 'dim_product_details', 'changed'
    FROM listed JOIN prices USING (product_key) WHERE price <> unit_price
    UNION ALL
    SELECT run, unnest([
        'dim_delivery_details', 'dim_product_details', 'dim_payment_details', 'fact_orders'
    ]), 'ran'
    FROM (VALUES (1), (2)) runs (run)
)
SELECT run_number, table_name, count(*) FILTER (event = 'added') AS rows_added,
       count(*) FILTER (event = 'changed') AS rows_changed
FROM events GROUP BY 1, 2
