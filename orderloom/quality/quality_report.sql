-- The result of each of the 27 checks on each batch.
WITH nulls AS (
    UNPIVOT (
        SELECT load_date, count(*) - count(COLUMNS(* EXCLUDE (
            line_id, load_date, delivery_city, delivery_country, delivery_contact_number)))
        FROM order_lines GROUP BY load_date
    ) ON COLUMNS(* EXCLUDE load_date)
),
types AS (
    SELECT load_date, column_name,
           (column_type <> if(column_name = 'payment_date', 'DATE', 'VARCHAR'))::BIGINT AS wrong
    FROM (SELECT DISTINCT load_date FROM order_lines), (DESCRIBE order_lines)
    WHERE column_name NOT IN ('line_id', 'load_date', 'unit_price', 'product_quantity',
                              'total_price', 'delivery_contact_number')
),
results (load_date, check_name, column_name, violations, severity) AS (
    SELECT load_date, 'all_values_unique', 'order_number',
           count(order_number) - count(DISTINCT order_number), 'error'
    FROM order_lines GROUP BY load_date
    UNION ALL
    SELECT load_date, 'all_values_nonnull', name, value, 'error' FROM nulls
    UNION ALL
    SELECT load_date, 'column_is_correct_type', column_name, wrong, 'error' FROM types
    UNION ALL
    SELECT load_date, 'column_is_multiplied_correctly', 'total_price',
           count(*) FILTER (unit_price * product_quantity <> total_price), 'warn'
    FROM order_lines GROUP BY load_date
)
SELECT load_date, check_name, column_name, violations = 0 AS passed, violations, severity
FROM results
