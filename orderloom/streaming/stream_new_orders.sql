-- The first usable line of each order number that is not loaded.
WITH lines AS (
    SELECT order_number, line_id, load_date, total_price, currency, product_quantity
    FROM order_lines
)
SELECT * FROM (FROM lines WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN fact_orders USING (order_number)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date, line_id) = 1
