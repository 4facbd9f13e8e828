-- The stored facts with their latest re-sent amounts.
WITH latest AS (
    FROM order_lines WHERE COLUMNS(['total_price', 'currency', 'product_quantity']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date DESC, line_id DESC) = 1
)
SELECT order_number, delivery_id, product_id, payment_id,
       coalesce(l.total_price, f.total_price) AS total_price,
       coalesce(l.currency, f.currency) AS currency,
       coalesce(l.product_quantity, f.product_quantity) AS product_quantity,
       CASE WHEN l.total_price <> f.total_price OR l.currency <> f.currency
                OR l.product_quantity <> f.product_quantity THEN load_date END AS corrected_on
FROM fact_orders f LEFT JOIN latest l USING (order_number)
