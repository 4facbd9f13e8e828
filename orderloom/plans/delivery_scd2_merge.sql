-- The delivery dimension after all lines are merged as one batch.
WITH stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
seen AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM order_lines
    WHERE client_name IS NOT NULL AND delivery_address IS NOT NULL AND delivery_postcode IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY client_key, address_key, postcode_key ORDER BY load_date, line_id) = 1
),
contradicted AS (
    SELECT delivery_id FROM stored d JOIN seen s USING (address_key, postcode_key)
    WHERE s.client_key <> d.client_key
    UNION
    SELECT delivery_id FROM stored d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
),
expired AS (
    SELECT delivery_id FROM contradicted JOIN stored USING (delivery_id) WHERE most_recent = 1
)
SELECT * REPLACE (
    if(delivery_id IN (FROM expired), DATE '2024-07-15', valid_to) AS valid_to,
    if(delivery_id IN (FROM expired), 0, most_recent) AS most_recent)
FROM stored
UNION ALL
SELECT (SELECT coalesce(max(delivery_id), 0) FROM stored)
           + row_number() OVER (ORDER BY address_key, postcode_key, client_key),
       client_name, delivery_address, delivery_postcode, delivery_city, delivery_country,
       delivery_contact_number, DATE '2024-07-15', NULL, 1, client_key, address_key, postcode_key
FROM seen ANTI JOIN stored USING (client_key, address_key, postcode_key)
