-- Each line's values paired with each other, and counted.
WITH cells AS (
    UNPIVOT (
        SELECT line_id,
               trim(lower(COLUMNS(* EXCLUDE (line_id, load_date, unit_price, total_price))::VARCHAR), ' '),
               (unit_price + 0.0::DOUBLE)::VARCHAR AS unit_price,
               (total_price + 0.0::DOUBLE)::VARCHAR AS total_price
        FROM order_lines
    ) ON COLUMNS(* EXCLUDE line_id)
),
together AS (
    SELECT a.name AS determinant, b.name AS dependent, a.value, b.value AS other, count(*) AS lines
    FROM cells a JOIN cells b USING (line_id) GROUP BY ALL
),
by_value AS (
    SELECT determinant, dependent, value, sum(lines) AS lines, max(lines) AS agreeing
    FROM together GROUP BY ALL
),
names AS (
    SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (line_id, load_date) FROM order_lines)
)
SELECT determinant, dependent, coalesce(sum(lines), 0)::BIGINT AS line_count,
       count(value) AS value_count, count(*) FILTER (agreeing < lines) AS conflicting_values,
       coalesce(sum(lines - agreeing), 0)::BIGINT AS violations, violations = 0 AS holds
FROM names a(determinant) JOIN names b(dependent) ON determinant != dependent
LEFT JOIN by_value USING (determinant, dependent)
GROUP BY determinant, dependent
