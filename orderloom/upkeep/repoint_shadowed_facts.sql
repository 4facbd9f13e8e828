-- Each id of a fact that is not the lowest with its dimension row's key.
WITH moves (column_name, old_id, new_id) AS (
    SELECT 'delivery_id', delivery_id, min(delivery_id) OVER (
        PARTITION BY trim(lower(client_name), ' '), trim(lower(delivery_address), ' '),
                     trim(lower(delivery_postcode), ' ')
    )
    FROM dim_delivery_details
    UNION ALL
    SELECT 'product_id', product_id,
           min(product_id) OVER (PARTITION BY trim(lower(product_name), ' '))
    FROM dim_product_details
    UNION ALL
    SELECT 'payment_id', payment_id,
           min(payment_id) OVER (PARTITION BY trim(lower(payment_billing_code), ' '))
    FROM dim_payment_details
),
ids AS (
    UNPIVOT fact_orders ON delivery_id, product_id, payment_id INTO NAME column_name VALUE old_id
)
SELECT order_number, column_name, old_id, new_id
FROM ids JOIN moves USING (column_name, old_id)
WHERE old_id <> new_id
