-- Dimension rows with a shared key, or with dates and a flag that disagree.
SELECT 'dim_product_details' AS table_name, product_id AS row_id, 'shared_key' AS problem
FROM dim_product_details
QUALIFY product_id > min(product_id) OVER (PARTITION BY trim(lower(product_name), ' '))
UNION ALL
SELECT 'dim_payment_details', payment_id, 'shared_key' FROM dim_payment_details
QUALIFY payment_id > min(payment_id) OVER (PARTITION BY trim(lower(payment_billing_code), ' '))
UNION ALL
SELECT 'dim_delivery_details', delivery_id, name
FROM (
    UNPIVOT (
        SELECT delivery_id,
               delivery_id > min(delivery_id) OVER (
                   PARTITION BY trim(lower(client_name), ' '), trim(lower(delivery_address), ' '),
                                trim(lower(delivery_postcode), ' ')) AS shared_key,
               most_recent = 1 AND valid_to IS NOT NULL AS current_but_closed,
               most_recent = 0 AND valid_to IS NULL AS expired_but_open,
               most_recent NOT IN (0, 1) AS bad_flag,
               valid_from IS NULL AS no_start,
               valid_to < valid_from AS ends_before_start
        FROM dim_delivery_details
    ) ON COLUMNS(* EXCLUDE delivery_id)
)
WHERE value
