-- Revenue per product, summed afresh from stored facts and accepted lines.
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
facts AS (
    SELECT product_name, currency, product_quantity, total_price, NULL::DATE AS load_date
    FROM fact_orders LEFT JOIN dim_product_details USING (product_id)
    UNION ALL
    SELECT product_name, currency, product_quantity, total_price, load_date
    FROM accepted ANTI JOIN fact_orders USING (order_number)
    QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date) = 1
)
SELECT trim(lower(product_name), ' ') AS product_key, currency, count(*) AS fact_count,
       sum(product_quantity)::BIGINT AS quantity, sum(total_price) AS revenue,
       max(load_date) AS last_load_date
FROM facts GROUP BY 1, 2
