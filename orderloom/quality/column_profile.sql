-- Nulls, blanks and distinct values per batch and order column.
WITH texts AS (
    SELECT load_date, (COLUMNS(* EXCLUDE (line_id, load_date, unit_price, total_price)))::VARCHAR,
           if(unit_price = 0, '0', unit_price::VARCHAR) AS unit_price,
           if(total_price = 0, '0', total_price::VARCHAR) AS total_price
    FROM order_lines
),
cells AS (
    SELECT * FROM texts
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE load_date)))
)
SELECT load_date, column_name, count(*) AS line_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count, count(DISTINCT value) = count(value) AS all_unique,
       max(length(value)::INTEGER) FILTER (
           column_name NOT IN ('unit_price', 'product_quantity', 'total_price', 'payment_date')
       ) AS max_length
FROM cells GROUP BY load_date, column_name
