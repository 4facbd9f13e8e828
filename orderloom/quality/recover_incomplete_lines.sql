-- Incomplete lines, filled from their bill, the stored products and their own amounts.
WITH lines AS (
    SELECT *, trim(lower(payment_billing_code), ' ') AS billing_key,
           trim(lower(product_name), ' ') AS product_key,
           try_cast(round(total_price / nullif(unit_price, 0)) AS INTEGER) AS pieces
    FROM order_lines
),
bills AS (
    SELECT billing_key, load_date,
           if(count(DISTINCT trim(lower(COLUMNS('client|currency|address|postcode|nt_type')), ' '))
              = 1, min(COLUMNS('client|currency|address|postcode|nt_type')), NULL),
           if(count(DISTINCT payment_date) = 1, min(payment_date), NULL) AS payment_date
    FROM lines GROUP BY billing_key, load_date
),
types AS (
    SELECT trim(lower(product_name), ' ') AS product_key, min(product_type) AS product_type
    FROM dim_product_details GROUP BY 1 HAVING count(DISTINCT trim(lower(product_type), ' ')) = 1
),
filled AS (
    SELECT l.* EXCLUDE (billing_key, product_key, pieces) REPLACE (
        coalesce(l.client_name, b.client_name) AS client_name,
        coalesce(l.product_type, t.product_type) AS product_type,
        coalesce(l.unit_price, l.total_price / nullif(l.product_quantity, 0)) AS unit_price,
        coalesce(l.product_quantity,
                 if(abs(pieces * l.unit_price - l.total_price) < 0.005, pieces, NULL))
            AS product_quantity,
        coalesce(l.total_price, l.unit_price * l.product_quantity) AS total_price,
        coalesce(l.currency, b.currency) AS currency,
        coalesce(l.delivery_address, b.delivery_address) AS delivery_address,
        coalesce(l.delivery_postcode, b.delivery_postcode) AS delivery_postcode,
        coalesce(l.payment_type, b.payment_type) AS payment_type,
        coalesce(l.payment_date, b.payment_date) AS payment_date
    )
    FROM lines l
    LEFT JOIN bills b ON b.billing_key = l.billing_key AND b.load_date = l.load_date
    LEFT JOIN types t ON t.product_key = l.product_key
),
gaps AS (
    SELECT line_id,
           string_agg(name, ',' ORDER BY name) FILTER (stage = 'sent') AS was_null,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (stage = 'filled'), '') AS still_null
    FROM (
        SELECT line_id, stage, COLUMNS(* EXCLUDE (
            line_id, stage, delivery_city, delivery_country, delivery_contact_number
        )) IS NULL
        FROM (SELECT *, 'sent' AS stage FROM order_lines UNION ALL SELECT *, 'filled' FROM filled)
    ) UNPIVOT (is_null FOR name IN (COLUMNS(* EXCLUDE (line_id, stage))))
    WHERE is_null GROUP BY line_id
)
FROM filled JOIN gaps USING (line_id)
