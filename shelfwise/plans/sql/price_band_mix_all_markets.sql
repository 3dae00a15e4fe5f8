, mix_points AS (
  SELECT DISTINCT country_code, model_number, current_price_usd FROM processed WHERE current_price_usd IS NOT NULL
), banded AS (
  SELECT country_code, CASE WHEN current_price_usd < 50 THEN '1. budget' WHEN current_price_usd BETWEEN 50 AND 120 THEN '2. mid-range' ELSE '3. premium' END AS price_segment, count(*) AS total_models FROM mix_points GROUP BY 1, 2
), totals AS (SELECT country_code, sum(total_models) AS n FROM banded GROUP BY 1)
SELECT b.country_code, b.price_segment, b.total_models, CAST((2 * (b.total_models * 100) * 10 + (t.n)) // (2 * (t.n)) AS DOUBLE) / 10.0 AS percentage
FROM banded b JOIN totals t USING (country_code) ORDER BY 1, 2
