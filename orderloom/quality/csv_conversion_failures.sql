-- Per export file and column, the values that do and do not convert.
WITH lines AS (
    SELECT DISTINCT *, raw_text IN ('', concat(
        'order_number,client_name,product_name,product_type,unit_price,product_quantity,',
        'total_price,currency,delivery_address,delivery_city,delivery_postcode,delivery_country,',
        'delivery_contact_number,payment_type,payment_billing_code,payment_date'
    )) AS skipped
    FROM order_csv_lines
),
split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),){16}') THEN [
        nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
    FROM lines
),
records AS (
    SELECT *, f[1] AS order_number, f[2] AS client_name, f[3] AS product_name, f[4] AS product_type,
           try_cast(regexp_extract(f[5], '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS unit_price,
           try_cast(regexp_extract(f[6], '^ *(-?\d+) *$', 1) AS INTEGER) AS product_quantity,
           try_cast(regexp_extract(f[7], '^ *(-?\d+(\.\d+)?) *$', 1) AS DOUBLE) AS total_price,
           f[8] AS currency, f[9] AS delivery_address, f[10] AS delivery_city,
           f[11] AS delivery_postcode, f[12] AS delivery_country, f[13] AS delivery_contact_number,
           f[14] AS payment_type, f[15] AS payment_billing_code,
           CASE WHEN regexp_full_match(trim(f[16], ' '),
                         '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
                 AND f[16] NOT LIKE '%0000%'
                THEN try_strptime(trim(f[16], ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%d/%m/%Y'])
           END::DATE AS payment_date
    FROM split
),
attempts AS (
    SELECT file_name, record_id,
           unnest(['unit_price', 'product_quantity', 'total_price', 'payment_date']) AS column_name,
           trim(unnest([f[5], f[6], f[7], f[16]]), ' ') AS value,
           unnest([unit_price IS NULL, product_quantity IS NULL,
                   total_price IS NULL, payment_date IS NULL]) AS lost
    FROM records WHERE f IS NOT NULL AND NOT skipped
)
SELECT file_name, column_name, count(*) FILTER (value IS NULL OR value = '') AS empty_count,
       count(*) FILTER (NOT lost) AS converted_count,
       count(*) FILTER (lost AND value <> '') AS failed_count,
       arg_min(value, record_id) FILTER (lost AND value <> '') AS first_failed_value
FROM attempts GROUP BY 1, 2
