SELECT CAST(row_number() OVER (ORDER BY first_seen) AS BIGINT) AS country_key, country_name
FROM (SELECT country AS country_name, min(src_order) AS first_seen FROM clean GROUP BY country)
