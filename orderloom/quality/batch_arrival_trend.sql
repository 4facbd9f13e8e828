-- Volume and payment lag per batch.
SELECT load_date, count(*) AS line_count,
       count(*) - lag(count(*)) OVER (ORDER BY load_date) AS line_change,
       count(*) - count(days) AS undated_lines,
       count(*) FILTER (days < 0) AS future_lines,
       count(*) FILTER (days > 60) AS late_lines,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2] AS median_lag,
       max(days) AS max_lag
FROM (SELECT load_date, (load_date - payment_date)::INTEGER AS days FROM order_lines)
GROUP BY load_date
