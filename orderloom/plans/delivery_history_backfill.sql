-- The delivery history that loading every batch into nothing gives.
WITH seen AS (
    SELECT DISTINCT load_date, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM order_lines
    WHERE client_name IS NOT NULL AND delivery_address IS NOT NULL AND delivery_postcode IS NOT NULL
),
versions AS (
    SELECT row_number() OVER (ORDER BY min(load_date), address_key, postcode_key, client_key)
               AS delivery_id,
           client_key, address_key, postcode_key, min(load_date) AS valid_from
    FROM seen GROUP BY client_key, address_key, postcode_key
),
contradicted AS (
    SELECT delivery_id, load_date FROM versions d JOIN seen s USING (address_key, postcode_key)
    WHERE s.client_key <> d.client_key
    UNION
    SELECT delivery_id, load_date FROM versions d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
)
SELECT v.*, min(load_date) AS valid_to, (min(load_date) IS NULL)::INTEGER AS most_recent
FROM versions v LEFT JOIN contradicted c ON c.delivery_id = v.delivery_id AND load_date > valid_from
GROUP BY ALL
