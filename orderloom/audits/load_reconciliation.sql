-- Lines and amounts by batch, currency and outcome.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
batches AS (
    SELECT l.load_date, count(*) AS line_count,
           count(DISTINCT c.order_number) = count(*) AS accepted
    FROM order_lines l LEFT JOIN complete c USING (line_id)
    GROUP BY ALL
),
accepted AS (
    SELECT * FROM order_lines WHERE load_date IN (SELECT load_date FROM batches WHERE accepted)
),
first_seen AS (SELECT order_number, min(load_date) AS first_day FROM accepted GROUP BY 1)
SELECT load_date, currency, CASE
           WHEN NOT b.accepted THEN 'rejected'
           WHEN order_number IN (SELECT order_number FROM fact_orders) THEN 'ignored'
           WHEN first_day < load_date THEN 'ignored'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS line_count, sum(product_quantity)::BIGINT AS quantity, sum(total_price) AS amount
FROM order_lines JOIN batches b USING (load_date) LEFT JOIN first_seen USING (order_number)
GROUP BY 1, 2, 3
