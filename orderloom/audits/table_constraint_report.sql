-- Violations of each unique and not-null constraint of the four stored tables.
WITH cells (table_name, column_name, value) AS (
    SELECT 'dim_delivery_details', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_delivery_details) UNPIVOT INCLUDE NULLS (
        value FOR name IN (
            delivery_id, client_name, delivery_address, delivery_postcode, most_recent
        )
    )
    UNION ALL
    SELECT 'dim_product_details', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_product_details)
    UNPIVOT INCLUDE NULLS (value FOR name IN (product_id, product_name, unit_price))
    UNION ALL
    SELECT 'dim_payment_details', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM dim_payment_details)
    UNPIVOT INCLUDE NULLS (value FOR name IN (payment_id, payment_billing_code))
    UNION ALL
    SELECT 'fact_orders', name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM fact_orders)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
declared (table_name, check_name, column_names) AS (
    VALUES
        ('dim_delivery_details', 'all_values_unique', ['delivery_id']),
        ('dim_product_details', 'all_values_unique', ['product_id', 'product_name']),
        ('dim_payment_details', 'all_values_unique', ['payment_id', 'payment_billing_code']),
        ('fact_orders', 'all_values_unique', ['order_number']),
        ('dim_delivery_details', 'all_values_nonnull',
         ['delivery_id', 'client_name', 'delivery_address', 'delivery_postcode', 'most_recent']),
        ('dim_product_details', 'all_values_nonnull', ['product_id', 'product_name', 'unit_price']),
        ('dim_payment_details', 'all_values_nonnull', ['payment_id', 'payment_billing_code']),
        ('fact_orders', 'all_values_nonnull',
         ['order_number', 'delivery_id', 'product_id', 'payment_id', 'total_price', 'currency',
          'product_quantity'])
),
counted AS (
    SELECT table_name, column_name,
           count(value) - count(DISTINCT value) AS repeats, count(*) - count(value) AS gaps
    FROM cells GROUP BY ALL
),
checked AS (
    SELECT table_name, check_name, column_name,
           coalesce(if(check_name = 'all_values_unique', repeats, gaps), 0) AS violations
    FROM (SELECT *, unnest(column_names) AS column_name FROM declared)
    LEFT JOIN counted USING (table_name, column_name)
)
SELECT table_name, check_name, column_name, violations = 0 AS passed, violations FROM checked
