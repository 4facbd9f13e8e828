-- Quality counts per batch.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
)
SELECT load_date, count(*) AS line_count,
       count(*) FILTER (line_id NOT IN (SELECT line_id FROM complete)) AS incomplete_lines,
       count(order_number) - count(DISTINCT order_number) AS repeated_numbers,
       count(*) FILTER (unit_price * product_quantity <> total_price) AS wrong_totals,
       count(DISTINCT order_number) FILTER (line_id IN (SELECT line_id FROM complete)) = count(*)
           AS would_pass
FROM order_lines GROUP BY 1
