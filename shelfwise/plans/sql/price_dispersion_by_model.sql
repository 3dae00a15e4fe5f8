SELECT model_number, count(*) AS n_points, avg(current_price_usd) AS mean_price_usd,
  stddev_pop(current_price_usd) AS stddev_price_usd,
  CASE WHEN avg(current_price_usd) <> 0 THEN stddev_pop(current_price_usd) / avg(current_price_usd) END AS cv
FROM price_points GROUP BY model_number HAVING count(*) >= 2
