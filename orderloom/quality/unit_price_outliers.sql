-- Prices far from their product's median.
WITH priced AS (
    SELECT line_id, trim(lower(product_name), ' ') AS product_key, unit_price
    FROM order_lines WHERE unit_price > 0
),
medians AS (
    SELECT product_key, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY 1 HAVING count(*) >= 5
)
SELECT line_id, product_key, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM priced JOIN medians USING (product_key)
WHERE unit_price > 4 * median_price OR unit_price < median_price / 4
