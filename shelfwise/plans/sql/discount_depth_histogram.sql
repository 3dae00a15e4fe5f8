SELECT country_code,
  CAST(CASE WHEN discount_percent >= 100 THEN 90 ELSE floor(discount_percent / 10) * 10 END AS INTEGER) AS bucket_low,
  count(*) AS points
FROM (SELECT DISTINCT country_code, model_number, discount_percent FROM processed WHERE lower(CAST(is_on_sale AS VARCHAR)) IN ('true', '1') AND discount_percent > 0) GROUP BY 1, 2 ORDER BY 1, 2
