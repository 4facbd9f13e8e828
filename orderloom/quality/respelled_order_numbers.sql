-- Order numbers that are not the first spelling of their key.
WITH numbers AS (
    SELECT order_number, load_date, line_id FROM order_lines WHERE order_number IS NOT NULL
    UNION ALL
    SELECT order_number, NULL, NULL FROM fact_orders
),
compared AS (
    SELECT *, first_value(order_number) OVER (
        PARTITION BY trim(lower(order_number), ' ')
        ORDER BY load_date NULLS FIRST, line_id, order_number
    ) AS first_spelling
    FROM numbers
)
SELECT order_number, first_spelling, bool_or(line_id IS NULL) AS is_loaded,
       count(line_id) AS line_count
FROM compared WHERE order_number <> first_spelling GROUP BY ALL
