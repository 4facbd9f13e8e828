-- The current delivery rows that the lines contradict, and how.
WITH stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
seen AS (
    SELECT DISTINCT trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM order_lines
    WHERE client_name IS NOT NULL AND delivery_address IS NOT NULL AND delivery_postcode IS NOT NULL
),
meetings AS (
    SELECT delivery_id, most_recent, if(s.client_key = d.client_key, 'used', 'renamed') AS kind
    FROM stored d JOIN seen s USING (address_key, postcode_key)
    UNION ALL
    SELECT delivery_id, most_recent, 'moved' FROM stored d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
)
SELECT delivery_id, count(*) FILTER (kind = 'renamed') AS other_clients,
       count(*) FILTER (kind = 'moved') AS other_places, bool_or(kind = 'used') AS still_used
FROM meetings WHERE most_recent = 1 GROUP BY 1 HAVING bool_or(kind <> 'used')
