-- Each product's greatest price in its latest batch.
WITH sent AS (
    SELECT trim(lower(product_name), ' ') AS product_key, max(load_date) AS priced_on,
           first(unit_price ORDER BY load_date DESC, unit_price DESC) AS sent_price
    FROM order_lines WHERE product_name IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1
),
listed AS (
    SELECT trim(lower(product_name), ' ') AS product_key, arg_min(unit_price, product_id) AS price
    FROM dim_product_details GROUP BY 1
)
SELECT product_key, coalesce(sent_price, price) AS unit_price, priced_on, price IS NULL AS is_new
FROM sent FULL JOIN listed USING (product_key)
