"""Ad hoc SQL queries over the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.model import pascal_case
from orderloom.sources.tables import Tables

# Every join has plain shuffles on both sides, so adaptive query execution can split a skewed key.
SALES_BY_YEAR_COUNTRY_AND_TYPE = """
WITH delivery AS (
    SELECT delivery_id, trim(lower(delivery_country)) AS country_key,
           trim(lower(client_name)) AS client_key
    FROM dim_delivery_details
),
product AS (SELECT product_id, trim(lower(product_type)) AS type_key FROM dim_product_details),
payment AS (SELECT payment_id, year(payment_date) AS payment_year FROM dim_payment_details)
SELECT payment_year, country_key, type_key, currency,
       count(*) AS fact_count,
       sum(product_quantity) AS quantity,
       sum(total_price) AS revenue,
       count(DISTINCT client_key) AS client_count
FROM fact_orders
JOIN payment USING (payment_id)
JOIN product USING (product_id)
JOIN delivery USING (delivery_id)
GROUP BY payment_year, country_key, type_key, currency
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    version: int | None = None,
    *,
    pascal_names: bool = False,
) -> DataFrame:
    """Run Spark SQL with each stored table registered as a temp view of the same name.

    All tables are read at the same version. With `pascal_names`, columns are renamed to PascalCase
    (e.g. DeliveryId instead of delivery_id).
    """
    tables = Tables(spark, data_dir, version)
    for table in tables.stored():
        column_names = (
            map(pascal_case, table.columns) if pascal_names else table.columns
        )
        tables.read(table).toDF(*column_names).createOrReplaceTempView(table.name)
    return spark.sql(sql)


def adhoc_star_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, country and product type using SQL over the full star schema."""
    return run_sql(spark, data_dir, SALES_BY_YEAR_COUNTRY_AND_TYPE)
