-- What was billed per product, against its list price.
WITH facts AS (
    SELECT *, if(product_quantity > 0, unit_price * product_quantity, NULL) AS listed
    FROM fact_orders JOIN dim_product_details USING (product_id)
)
SELECT product_id, currency, unit_price, sum(product_quantity)::BIGINT AS quantity,
       sum(total_price) AS billed, unit_price * quantity AS at_list_price,
       count(*) FILTER (total_price < listed - 0.005::DOUBLE) AS below_list,
       count(*) FILTER (total_price > listed + 0.005::DOUBLE) AS above_list
FROM facts GROUP BY 1, 2, 3
