-- The delivery rows of a first load, with the count and total of their facts.
WITH lines AS (
    SELECT *, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key,
           count(unit_price) OVER (PARTITION BY trim(lower(product_name), ' ')) > 0 AS priced
    FROM order_lines
    QUALIFY client_key IS NOT NULL AND address_key IS NOT NULL AND postcode_key IS NOT NULL
),
facts AS (
    SELECT line_id, total_price AS loaded_price FROM lines
    WHERE priced AND COLUMNS(['order_number', 'product_name', 'payment_billing_code',
                              'total_price', 'currency', 'product_quantity']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date, line_id) = 1
)
SELECT row_number() OVER (ORDER BY address_key, postcode_key, client_key) AS delivery_id,
       client_key, address_key, postcode_key,
       DATE '2024-07-15' AS valid_from, NULL::DATE AS valid_to, 1 AS most_recent,
       count(loaded_price) AS fact_count, sum(loaded_price) AS total_price
FROM lines LEFT JOIN facts USING (line_id)
GROUP BY client_key, address_key, postcode_key
