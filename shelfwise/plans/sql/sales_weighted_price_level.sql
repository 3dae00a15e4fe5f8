, price AS (
  SELECT country_code, model_number, CAST(median(current_price_usd) AS DECIMAL(18, 3)) AS p FROM processed WHERE current_price_usd IS NOT NULL GROUP BY ALL
), sold AS (
  SELECT country_code, model_number, sum(units_sold) AS w FROM unit_sales GROUP BY ALL HAVING sum(units_sold) > 0
)
SELECT country_code, count(*) AS models, CAST(sum(w) AS BIGINT) AS units_sold, CAST(sum(p * CAST(w AS BIGINT)) AS DOUBLE) / CAST(sum(w) AS DOUBLE) AS weighted_price_usd, CAST(sum(p) AS DOUBLE) / count(*) AS plain_price_usd
FROM price JOIN sold USING (country_code, model_number) GROUP BY country_code
ORDER BY weighted_price_usd DESC, country_code
