-- Facts without a dimension row, and dimension rows without a fact.
WITH pointers AS (
    SELECT unnest(['dim_delivery_details', 'dim_product_details', 'dim_payment_details']) AS name,
           unnest([delivery_id, product_id, payment_id]) AS id
    FROM fact_orders
),
present (name, id) AS (
    SELECT 'dim_delivery_details', delivery_id FROM dim_delivery_details
    UNION ALL SELECT 'dim_product_details', product_id FROM dim_product_details
    UNION ALL SELECT 'dim_payment_details', payment_id FROM dim_payment_details
),
orphans AS (FROM pointers ANTI JOIN present USING (name, id)),
unused AS (FROM present EXCEPT FROM pointers)
SELECT table_name, (SELECT count(*) FROM fact_orders) AS fact_count,
       (SELECT count(*) FROM orphans WHERE name = table_name) AS orphan_facts,
       (SELECT count(DISTINCT id) FROM orphans WHERE name = table_name) AS orphan_ids,
       (SELECT count(*) FROM unused WHERE name = table_name) AS unused_rows,
       table_name NOT IN (SELECT name FROM orphans) AS passed
FROM (VALUES ('dim_delivery_details'), ('dim_product_details'), ('dim_payment_details'))
    AS dimensions (table_name)
