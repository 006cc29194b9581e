SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, country_name
FROM (SELECT customer_id, arg_min(country, src_order) AS country_name FROM clean GROUP BY customer_id)
