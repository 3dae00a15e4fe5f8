, mm AS (SELECT DISTINCT country_code, model_number FROM processed),
sizes AS (SELECT country_code, count(*) AS n FROM mm GROUP BY 1),
shared AS (
  SELECT a.country_code AS market_a, b.country_code AS market_b, count(*) AS shared_models
  FROM mm a JOIN mm b ON a.model_number = b.model_number AND a.country_code < b.country_code GROUP BY 1, 2
)
SELECT sa.country_code AS market_a, sb.country_code AS market_b, sa.n AS a_models, sb.n AS b_models,
  coalesce(s.shared_models, 0) AS shared_models,
  coalesce(s.shared_models, 0) / (sa.n + sb.n - coalesce(s.shared_models, 0)) AS jaccard
FROM sizes sa JOIN sizes sb ON sa.country_code < sb.country_code
LEFT JOIN shared s ON s.market_a = sa.country_code AND s.market_b = sb.country_code
