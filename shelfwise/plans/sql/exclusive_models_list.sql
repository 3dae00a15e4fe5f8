SELECT model_number, max(country_code) AS country_code, count(DISTINCT size_label) AS sizes,
  count(*) AS total_rows
FROM processed GROUP BY model_number HAVING count(DISTINCT country_code) = 1
