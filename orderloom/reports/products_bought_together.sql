-- Pairs of products that share at least three bills.
WITH items AS (
    SELECT payment_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM fact_orders GROUP BY 1, 2
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS basket_count,
       count(*) * (SELECT count(DISTINCT payment_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b USING (payment_id) WHERE a.product_id < b.product_id
GROUP BY 1, 2, a.baskets, b.baskets HAVING count(*) >= 3
