-- The payment dimension after all lines are loaded as one batch.
WITH offers AS (
    SELECT payment_billing_code, payment_type, payment_date,
           trim(lower(payment_billing_code), ' ') AS billing_key,
           trim(lower(payment_type), ' ') AS type_key
    FROM order_lines WHERE payment_billing_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY billing_key, type_key, payment_date
        ORDER BY payment_billing_code, payment_type) = 1
),
taken AS (
    FROM offers ANTI JOIN dim_payment_details USING (payment_billing_code)
    QUALIFY row_number() OVER (
        PARTITION BY payment_billing_code
        ORDER BY type_key NULLS FIRST, payment_date NULLS FIRST) = 1
),
payments AS (
    FROM dim_payment_details
    UNION ALL
    SELECT (SELECT coalesce(max(payment_id), 0) FROM dim_payment_details) + row_number() OVER (
               ORDER BY billing_key, type_key NULLS FIRST, payment_date NULLS FIRST),
           payment_billing_code, payment_type, payment_date
    FROM taken
)
SELECT * FROM payments
