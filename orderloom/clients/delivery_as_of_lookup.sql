-- The delivery version that was valid on each fact's payment date.
WITH versions AS (SELECT *, trim(lower(client_name), ' ') AS client_key FROM dim_delivery_details)
SELECT order_number, f.delivery_id, payment_date,
       max((v.delivery_id = f.delivery_id, v.valid_from, v.delivery_id))[3] AS as_of_delivery_id
FROM fact_orders f
LEFT JOIN dim_payment_details USING (payment_id)
LEFT JOIN versions own USING (delivery_id)
LEFT JOIN versions v ON v.client_key = own.client_key
    AND v.valid_from <= payment_date AND payment_date < coalesce(v.valid_to, DATE 'infinity')
GROUP BY 1, 2, 3
