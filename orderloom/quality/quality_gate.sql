-- Whether each batch may be loaded, and the checks that it fails.
WITH nulls AS (
    UNPIVOT (
        SELECT load_date, count(*) - count(COLUMNS(* EXCLUDE (
            line_id, load_date, delivery_city, delivery_country, delivery_contact_number)))
        FROM order_lines GROUP BY load_date
    ) ON COLUMNS(* EXCLUDE load_date)
),
failures AS (
    SELECT load_date, 'all_values_nonnull:' || name AS failure FROM nulls WHERE value > 0
    UNION
    SELECT load_date, 'all_values_unique:order_number' FROM order_lines
    GROUP BY load_date, order_number HAVING count(order_number) > 1
),
listed AS (
    SELECT load_date, string_agg(failure, ',' ORDER BY failure) AS failed FROM failures GROUP BY 1
)
SELECT load_date, count(*) AS line_count, failed IS NULL AS accepted,
       coalesce(failed, '') AS failed_checks,
       count(*) FILTER (unit_price * product_quantity <> total_price) > 0 AS price_warning
FROM order_lines LEFT JOIN listed USING (load_date)
GROUP BY load_date, failed
