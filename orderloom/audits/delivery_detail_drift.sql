-- Stored delivery details that differ from the last ones sent.
WITH stored AS (
    SELECT delivery_id, column_name, stored_value, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM dim_delivery_details UNPIVOT INCLUDE NULLS (
        stored_value FOR column_name IN (delivery_city, delivery_country, delivery_contact_number))
    WHERE most_recent = 1
),
latest AS (
    SELECT column_name, latest_value, load_date, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key
    FROM order_lines UNPIVOT (
        latest_value FOR column_name IN (delivery_city, delivery_country, delivery_contact_number))
    QUALIFY row_number() OVER (
        PARTITION BY column_name, client_key, address_key, postcode_key
        ORDER BY load_date DESC, line_id DESC) = 1
)
SELECT delivery_id, column_name, stored_value, latest_value, load_date
FROM stored JOIN latest USING (column_name, client_key, address_key, postcode_key)
WHERE trim(lower(stored_value), ' ') IS DISTINCT FROM trim(lower(latest_value), ' ')
