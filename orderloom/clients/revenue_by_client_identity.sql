-- Revenue per group of connected delivery rows.
WITH RECURSIVE stored AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details
),
neighbours AS (
    SELECT DISTINCT a.client_key, b.client_key AS neighbour
    FROM stored a JOIN stored b USING (address_key, postcode_key)
),
reached AS (
    SELECT client_key, min(delivery_id) AS from_id FROM stored GROUP BY 1
    UNION
    SELECT neighbour, from_id FROM reached JOIN neighbours USING (client_key)
),
members AS (
    FROM stored
    JOIN (SELECT client_key, min(from_id) AS group_id FROM reached GROUP BY 1) USING (client_key)
),
names AS (
    SELECT group_id,
           first(client_name ORDER BY valid_from DESC NULLS LAST, delivery_id DESC) AS latest_name
    FROM members GROUP BY 1
)
SELECT group_id, currency, latest_name, count(*) AS fact_count, sum(total_price) AS revenue
FROM fact_orders JOIN members USING (delivery_id) JOIN names USING (group_id) GROUP BY ALL
