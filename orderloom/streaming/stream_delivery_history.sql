-- The delivery versions that the batches open and expire.
WITH stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
seen AS (
    SELECT DISTINCT load_date, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM order_lines
    WHERE client_name IS NOT NULL AND delivery_address IS NOT NULL AND delivery_postcode IS NOT NULL
),
opened AS (
    SELECT client_key, address_key, postcode_key, min(load_date) AS opened_on
    FROM seen ANTI JOIN stored USING (client_key, address_key, postcode_key) GROUP BY ALL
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
)
SELECT client_key, address_key, postcode_key, 'opened' AS change_kind, opened_on AS load_date
FROM opened
UNION ALL
SELECT client_key, address_key, postcode_key, 'expired', min(load_date)
FROM contradicted WHERE opened_on IS NULL OR opened_on < load_date GROUP BY 1, 2, 3
