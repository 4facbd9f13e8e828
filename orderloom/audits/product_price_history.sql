-- Each product's price per batch, against the price before.
WITH prices AS (
    SELECT trim(lower(product_name), ' ') AS product_key, load_date, max(unit_price) AS unit_price
    FROM order_lines WHERE product_name IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL
),
listed AS (
    SELECT trim(lower(product_name), ' ') AS product_key, arg_min(unit_price, product_id) AS price
    FROM dim_product_details GROUP BY 1
)
SELECT product_key, load_date, unit_price,
       coalesce(lag(unit_price) OVER (PARTITION BY product_key ORDER BY load_date), price)
           AS previous_price,
       CASE WHEN unit_price > previous_price THEN 'raised'
            WHEN unit_price < previous_price THEN 'lowered'
            WHEN unit_price = previous_price THEN 'same'
            ELSE 'new' END AS change_kind
FROM prices LEFT JOIN listed USING (product_key)
