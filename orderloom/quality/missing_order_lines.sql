-- Orders with fewer distinct line positions than their highest position.
WITH parts AS (
    SELECT string_split(trim(lower(order_number), ' '), '-') AS part
    FROM (SELECT order_number FROM fact_orders UNION SELECT order_number FROM order_lines)
),
positions AS (
    SELECT DISTINCT array_to_string(part[:-2], '-') AS order_key,
           TRY_CAST(part[-1] AS INTEGER) AS line
    FROM parts WHERE len(part) > 1 AND regexp_full_match(part[-1], '[0-9]+')
)
SELECT order_key, max(line) AS last_line, count(*) AS lines_seen,
       max(line) - count(*) AS missing_lines
FROM positions WHERE line BETWEEN 1 AND 999999999 GROUP BY 1 HAVING max(line) > count(*)
