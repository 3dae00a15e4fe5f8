, m AS (
  SELECT country_code, model_number, min(current_price_usd) AS m FROM processed
  WHERE current_price_usd > 0 GROUP BY 1, 2
)
SELECT a.country_code, count(*) AS shared_models, median(a.m / b.m) AS price_ratio_median
FROM m a JOIN m b ON a.model_number = b.model_number AND b.country_code = 'US'
WHERE a.country_code <> 'US' GROUP BY a.country_code
