-- The product dimension after all lines are merged as one batch.
WITH stored AS (SELECT *, trim(lower(product_name), ' ') AS product_key FROM dim_product_details),
dearest AS (
    SELECT product_name, product_type, unit_price, trim(lower(product_name), ' ') AS product_key
    FROM order_lines WHERE product_name IS NOT NULL AND unit_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_key
        ORDER BY unit_price DESC, product_name, product_type NULLS LAST) = 1
)
SELECT product_id, s.product_name, s.product_type,
       coalesce(d.unit_price, s.unit_price) AS unit_price, product_key
FROM stored s LEFT JOIN dearest d USING (product_key)
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM stored)
           + row_number() OVER (ORDER BY product_key), *
FROM dearest ANTI JOIN stored USING (product_key)
