-- Country names that mostly stand at postcodes where one longer name is the usual one.
WITH sites AS (
    SELECT DISTINCT replace(lower(delivery_postcode), ' ', '') AS postcode,
           trim(lower(delivery_address), ' ') AS address_key,
           trim(lower(delivery_country), ' ') AS country_key
    FROM (FROM order_lines UNION ALL BY NAME FROM dim_delivery_details)
    WHERE postcode <> '' AND country_key <> '' AND address_key IS NOT NULL
),
usage AS (SELECT postcode, country_key, count(*) AS sites FROM sites GROUP BY ALL),
votes AS (
    SELECT *, sum(sites) OVER (PARTITION BY country_key)::BIGINT AS site_count,
           first_value(country_key) OVER (
               PARTITION BY postcode ORDER BY sites DESC, length(country_key) DESC, country_key
           ) AS full_country_key
    FROM usage
)
SELECT country_key, full_country_key, site_count, sum(sites) / site_count AS agreement
FROM votes WHERE length(full_country_key) > length(country_key)
GROUP BY country_key, full_country_key, site_count HAVING agreement > 0.5
