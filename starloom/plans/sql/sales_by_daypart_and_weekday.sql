SELECT day_of_week,
  CASE WHEN hour BETWEEN 5 AND 11 THEN 'Sáng' WHEN hour BETWEEN 12 AND 17 THEN 'Trưa/Chiều' ELSE 'Tối/Đêm' END AS time_of_day,
  bool_or(day_of_week IN (6, 7)) AS is_weekend, count(*) AS sales_lines, CAST(sum(total_amount) AS DECIMAL(22,2)) AS net_revenue
FROM sales GROUP BY 1, 2
