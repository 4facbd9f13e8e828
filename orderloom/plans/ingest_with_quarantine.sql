-- The fate of each line when incomplete ones are set aside.
WITH incomplete AS (
    SELECT line_id, string_agg(name, ',' ORDER BY name) AS null_columns
    FROM (
        UNPIVOT (
            SELECT line_id, COLUMNS(* EXCLUDE (
                line_id, load_date, delivery_city, delivery_country, delivery_contact_number
            )) IS NULL
            FROM order_lines
        ) ON COLUMNS(* EXCLUDE line_id)
    )
    WHERE value GROUP BY line_id
)
SELECT line_id, CASE
           WHEN null_columns IS NOT NULL THEN 'quarantined'
           WHEN order_number IN (SELECT order_number FROM fact_orders) THEN 'already_loaded'
           WHEN row_number() OVER (
               PARTITION BY order_number, null_columns ORDER BY load_date, line_id
           ) > 1 THEN 'repeat'
           ELSE 'loaded'
       END AS outcome, null_columns
FROM order_lines LEFT JOIN incomplete USING (line_id)
