-- The delivery and product rows that one batch of all complete lines changes.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
seen AS (
    SELECT DISTINCT trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM complete
),
current_rows AS (FROM stored WHERE most_recent = 1),
expired AS (
    SELECT delivery_id FROM current_rows d JOIN seen s USING (address_key, postcode_key)
    WHERE s.client_key <> d.client_key
    UNION
    SELECT delivery_id FROM current_rows d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
),
listed AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
prices AS (
    SELECT trim(lower(product_name), ' ') AS product_key, max(unit_price) AS price
    FROM complete GROUP BY 1
)
SELECT 'dim_product_details' AS table_name, product_id AS row_id, 'repriced' AS change_kind,
       unit_price AS old_price, price AS new_price
FROM listed JOIN prices USING (product_key) WHERE price <> unit_price
UNION ALL
SELECT 'dim_product_details', (SELECT coalesce(max(product_id), 0) FROM listed)
           + row_number() OVER (ORDER BY product_key), 'added', NULL, price
FROM prices ANTI JOIN listed USING (product_key)
UNION ALL
SELECT 'dim_delivery_details', delivery_id, 'expired', NULL, NULL FROM expired
UNION ALL
SELECT 'dim_delivery_details', (SELECT coalesce(max(delivery_id), 0) FROM stored)
           + row_number() OVER (ORDER BY address_key, postcode_key, client_key), 'added', NULL, NULL
FROM seen ANTI JOIN stored USING (client_key, address_key, postcode_key)
