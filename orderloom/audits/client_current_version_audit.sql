-- Clients with no current delivery row, or with several.
SELECT trim(lower(client_name), ' ') AS client_key, count(*) AS version_count,
       count(*) FILTER (most_recent = 1) AS current_count,
       if(current_count = 0, 'none', 'several') AS finding,
       first(delivery_id ORDER BY valid_from DESC NULLS LAST, delivery_id DESC)
           AS latest_delivery_id
FROM dim_delivery_details GROUP BY 1 HAVING current_count <> 1
