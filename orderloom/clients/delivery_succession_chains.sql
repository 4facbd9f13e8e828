-- Each delivery row's successor, and the end of its chain.
WITH RECURSIVE stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
followers AS (
    SELECT d, s FROM stored d JOIN stored s USING (address_key, postcode_key)
    WHERE s.valid_from = d.valid_to AND s.client_key <> d.client_key
    UNION ALL
    SELECT d, s FROM stored d JOIN stored s USING (client_key)
    WHERE s.valid_from = d.valid_to
      AND s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
),
steps AS (
    SELECT d.delivery_id AS expired_id, min(s.delivery_id) AS successor_id FROM followers
    WHERE d.most_recent = 0 AND s.delivery_id > d.delivery_id GROUP BY 1
),
walks AS (
    SELECT delivery_id, delivery_id AS reached, 0 AS hops FROM stored
    UNION ALL
    SELECT delivery_id, successor_id, hops + 1 FROM walks JOIN steps ON expired_id = reached
)
SELECT delivery_id, successor_id, max(reached) AS final_id, max(hops) AS hops
FROM walks LEFT JOIN steps ON expired_id = delivery_id GROUP BY 1, 2
