-- Every delivery version with the total of its orders.
SELECT d.*, sum(total_price) AS total_price
FROM dim_delivery_details d LEFT JOIN fact_orders USING (delivery_id)
GROUP BY ALL ORDER BY d.delivery_id
