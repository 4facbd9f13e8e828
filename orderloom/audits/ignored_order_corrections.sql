-- Re-sent lines that differ from their stored fact.
SELECT line_id, order_number, concat_ws(',',
           if(l.currency IS DISTINCT FROM f.currency, 'currency', NULL),
           if(l.product_quantity IS DISTINCT FROM f.product_quantity, 'product_quantity', NULL),
           if(l.total_price IS DISTINCT FROM f.total_price, 'total_price', NULL)
       ) AS changed_columns,
       f.total_price AS stored_total, l.total_price AS sent_total
FROM order_lines l JOIN fact_orders f USING (order_number) WHERE changed_columns <> ''
