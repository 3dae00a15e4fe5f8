, c AS (
  SELECT country_code, model_number,
    min(CASE WHEN price_local IS NOT NULL THEN least(price_local, coalesce(sale_price_local, price_local)) END) AS c
  FROM processed WHERE exchange_rate_to_usd IS NULL
    AND CASE WHEN price_local IS NOT NULL THEN least(price_local, coalesce(sale_price_local, price_local)) END > 0
  GROUP BY 1, 2
), u AS (
  SELECT model_number, min(current_price_usd) AS u FROM processed
  WHERE country_code = 'US' AND current_price_usd > 0 GROUP BY 1
)
SELECT country_code, count(*) AS shared_models, median(c / u) AS implied_units_per_usd
FROM c JOIN u USING (model_number) GROUP BY country_code
