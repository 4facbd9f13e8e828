-- Revenue by city, country and currency.
WITH facts AS (
    SELECT *, trim(lower(delivery_country), ' ') AS country_key,
           trim(lower(delivery_city), ' ') AS city_key
    FROM fact_orders JOIN dim_delivery_details USING (delivery_id)
)
SELECT currency,
       CASE grouping(country_key, city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'total'
       END AS grain,
       country_key, city_key, count(*) AS fact_count, count(DISTINCT delivery_id) AS delivery_count,
       sum(total_price) AS revenue
FROM facts GROUP BY currency, ROLLUP (country_key, city_key)
