-- The twenty best clients in each currency.
WITH clients AS (
    SELECT currency, trim(lower(client_name), ' ') AS client_key, sum(total_price) AS revenue,
           count(*) AS fact_count, count(DISTINCT delivery_id) AS delivery_count
    FROM fact_orders JOIN dim_delivery_details USING (delivery_id) GROUP BY ALL
)
SELECT currency, (row_number() OVER (
           PARTITION BY currency ORDER BY round(revenue, 2) DESC, client_key
       ))::INTEGER AS client_rank, * EXCLUDE currency
FROM clients QUALIFY client_rank <= 20
