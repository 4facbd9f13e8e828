-- Keys with several spellings, and the usual spelling of each.
WITH spellings AS (
    SELECT name AS column_name, value AS spelling, count(*) AS lines
    FROM (UNPIVOT order_lines
          ON client_name, delivery_address, delivery_postcode, product_name, payment_billing_code)
    GROUP BY ALL
)
SELECT column_name, trim(lower(spelling), ' ') AS match_key, count(*) AS spelling_count,
       sum(lines)::BIGINT AS line_count,
       first(spelling ORDER BY lines DESC, spelling) AS usual_spelling
FROM spellings GROUP BY 1, 2 HAVING count(*) > 1
