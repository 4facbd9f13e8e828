-- The delivery dimension after every batch is merged under the strict rule.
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
alive AS (
    SELECT DATE '0001-01-01' AS load_date, client_key, address_key, postcode_key
    FROM stored WHERE most_recent = 1
    UNION FROM seen
),
triples AS (SELECT DISTINCT client_key, address_key, postcode_key FROM alive),
contradicted AS (
    SELECT load_date, d.* FROM triples d JOIN seen s USING (address_key, postcode_key)
    WHERE s.client_key <> d.client_key
    UNION
    SELECT load_date, d.* FROM triples d JOIN seen s USING (client_key)
    WHERE s.address_key <> d.address_key AND s.postcode_key <> d.postcode_key
),
ends AS (FROM contradicted EXCEPT FROM seen),
versions AS (
    SELECT client_key, address_key, postcode_key, min(load_date) AS opened, closed
    FROM (
        SELECT a.*, min(e.load_date) FILTER (e.load_date > a.load_date) AS closed
        FROM alive a LEFT JOIN ends e USING (client_key, address_key, postcode_key) GROUP BY ALL
    ) GROUP BY ALL
)
SELECT delivery_id, client_key, address_key, postcode_key, valid_from,
       if(most_recent = 1, coalesce(closed, valid_to), valid_to) AS valid_to,
       if(most_recent = 1 AND closed IS NOT NULL, 0, most_recent) AS most_recent
FROM stored
LEFT JOIN (FROM versions WHERE year(opened) = 1) USING (client_key, address_key, postcode_key)
UNION ALL
SELECT (SELECT coalesce(max(delivery_id), 0) FROM stored)
           + row_number() OVER (ORDER BY opened, address_key, postcode_key, client_key),
       client_key, address_key, postcode_key, opened, closed, (closed IS NULL)::INTEGER
FROM versions WHERE year(opened) > 1
