-- The orders of all accepted batches, as a load without the second newest one leaves them.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
days AS (
    SELECT l.load_date, row_number() OVER (ORDER BY l.load_date DESC) = 2 AS is_retracted
    FROM order_lines l LEFT JOIN complete c USING (line_id)
    GROUP BY l.load_date HAVING count(DISTINCT c.order_number) = count(*)
),
lines AS (
    SELECT *, trim(lower(client_name), ' ') AS client, trim(lower(delivery_address), ' ') AS address,
           trim(lower(delivery_postcode), ' ') AS postcode, trim(lower(product_name), ' ') AS product
    FROM order_lines JOIN days USING (load_date) WHERE NOT is_retracted
),
stored AS (
    SELECT trim(lower(client_name), ' ') AS client, trim(lower(delivery_address), ' ') AS address,
           trim(lower(delivery_postcode), ' ') AS postcode,
           arg_min(most_recent, delivery_id) AS flag, NULL::DATE AS added_on
    FROM dim_delivery_details GROUP BY 1, 2, 3
),
versions AS (
    FROM stored
    UNION ALL
    SELECT client, address, postcode, 1, min(load_date)
    FROM lines ANTI JOIN stored USING (client, address, postcode) GROUP BY 1, 2, 3
),
flags AS (
    SELECT client, address, postcode, if(flag = 1 AND EXISTS (
        FROM lines l
        WHERE (v.added_on IS NULL OR l.load_date > v.added_on)
          AND (l.client != v.client AND l.address = v.address AND l.postcode = v.postcode
               OR l.client = v.client AND l.address != v.address AND l.postcode != v.postcode)
    ), 0, flag) AS most_recent
    FROM versions v
),
prices AS (
    SELECT product, first(unit_price ORDER BY load_date DESC, unit_price DESC) AS last_price
    FROM lines GROUP BY 1
),
remaining AS (
    FROM lines JOIN flags USING (client, address, postcode) JOIN prices USING (product)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date) = 1
),
added AS (
    SELECT DISTINCT order_number
    FROM order_lines JOIN days USING (load_date) ANTI JOIN fact_orders USING (order_number)
)
SELECT order_number, load_date IS NULL AS removed, load_date, total_price, currency,
       product_quantity, last_price AS unit_price, most_recent
FROM added LEFT JOIN remaining USING (order_number)
