-- Order numbers that are on more than one line.
WITH variants AS (
    SELECT order_number, count(*) AS variant_count
    FROM (SELECT DISTINCT * EXCLUDE (line_id, load_date) FROM order_lines) GROUP BY 1
),
lines AS (
    SELECT *, count(*) OVER (PARTITION BY order_number, load_date) AS in_batch FROM order_lines
)
SELECT order_number, count(*) AS line_count, count(DISTINCT load_date) AS batch_count,
       max(in_batch) AS most_in_one_batch, variant_count,
       first(line_id ORDER BY load_date, line_id) AS first_line_id
FROM lines JOIN variants USING (order_number)
GROUP BY order_number, variant_count HAVING count(*) > 1
