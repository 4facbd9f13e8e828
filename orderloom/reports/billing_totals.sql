-- One total per bill and currency.
SELECT payment_id, currency, payment_billing_code, payment_date, count(order_number) AS fact_count,
       count(DISTINCT product_id) AS product_count, sum(total_price) AS amount
FROM dim_payment_details LEFT JOIN fact_orders USING (payment_id) GROUP BY ALL
