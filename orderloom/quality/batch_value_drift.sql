-- Each value's share of its batch, against its share of the batch before.
WITH batches AS (
    SELECT load_date, count(*) AS lines, lag(load_date) OVER (ORDER BY load_date) AS day_before
    FROM order_lines GROUP BY 1
),
cells AS (
    SELECT load_date,
           unnest(['currency', 'product_type', 'payment_type', 'delivery_country',
                   'unit_price', 'product_quantity']) AS column_name,
           unnest([trim(lower(currency), ' '), trim(lower(product_type), ' '),
                   trim(lower(payment_type), ' '), trim(lower(delivery_country), ' '),
                   length(TRY_CAST(floor(abs(unit_price)) AS BIGINT)::VARCHAR) || '-digit',
                   length(abs(product_quantity::BIGINT)::VARCHAR) || '-digit']) AS value
    FROM order_lines
),
shares AS (
    SELECT load_date, day_before, column_name, value, count(*) / any_value(lines) AS share
    FROM cells JOIN batches USING (load_date) GROUP BY ALL
),
compared AS (
    SELECT own.*, coalesce(earlier.share, 0) AS share_before
    FROM shares own LEFT JOIN shares earlier
        ON earlier.load_date = own.day_before AND earlier.column_name = own.column_name
        AND earlier.value IS NOT DISTINCT FROM own.value
    WHERE own.day_before IS NOT NULL
)
SELECT load_date, column_name,
       1 - sum(least(share, share_before)) OVER (PARTITION BY load_date, column_name) AS drift,
       value AS rising_value, share_before, share
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY load_date, column_name ORDER BY share - share_before DESC, value NULLS FIRST
) = 1
