-- The facts that the accepted batches add, with their keys.
WITH complete AS (
    SELECT * FROM order_lines
    WHERE COLUMNS(* EXCLUDE (delivery_city, delivery_country, delivery_contact_number)) IS NOT NULL
),
batches AS (
    SELECT l.load_date, count(*) AS line_count,
           count(DISTINCT c.order_number) = count(*) AS accepted
    FROM order_lines l LEFT JOIN complete c USING (line_id)
    GROUP BY ALL
),
accepted AS (
    SELECT * FROM order_lines WHERE load_date IN (SELECT load_date FROM batches WHERE accepted)
)
SELECT order_number, load_date, trim(lower(client_name), ' ') AS client_key,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_postcode), ' ') AS postcode_key,
           trim(lower(product_name), ' ') AS product_key,
           trim(lower(payment_billing_code), ' ') AS billing_key,
           total_price, currency, product_quantity
FROM accepted ANTI JOIN fact_orders USING (order_number)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY load_date) = 1
