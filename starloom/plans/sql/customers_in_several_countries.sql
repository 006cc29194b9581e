SELECT customer_id, count(DISTINCT country) AS countries, arg_min(country, src_order) AS first_country,
  arg_max(country, src_order) AS last_country, count(*) AS lines
FROM clean WHERE customer_id <> '-1' GROUP BY customer_id HAVING count(DISTINCT country) >= 2
