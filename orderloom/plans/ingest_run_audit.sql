-- What each batch adds, expires and reprices.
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
expired AS (
    SELECT min(load_date) AS load_date FROM contradicted
    WHERE opened_on IS NULL OR opened_on < load_date
    GROUP BY delivery_id, client_key, address_key, postcode_key
),
repriced AS (
    SELECT load_date FROM prices LEFT JOIN listed USING (product_key)
    QUALIFY price <> coalesce(
        lag(price) OVER (PARTITION BY product_key, product_id ORDER BY load_date), unit_price)
),
events (event, load_date) AS (
    FROM added
    UNION ALL SELECT 'expired', * FROM expired
    UNION ALL SELECT 'repriced', * FROM repriced
)
SELECT load_date, line_count, accepted,
       count(*) FILTER (event = 'expired') AS deliveries_expired,
       count(*) FILTER (event = 'dim_delivery_details') AS deliveries_added,
       count(*) FILTER (event = 'dim_product_details') AS products_added,
       count(*) FILTER (event = 'repriced') AS products_repriced,
       count(*) FILTER (event = 'dim_payment_details') AS payments_added,
       count(*) FILTER (event = 'fact_orders') AS facts_added
FROM batches LEFT JOIN events USING (load_date) GROUP BY 1, 2, 3
