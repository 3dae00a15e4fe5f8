, pc AS (
  SELECT country_code, category, count(DISTINCT model_number) AS models FROM processed GROUP BY 1, 2
), pm AS (SELECT country_code, count(DISTINCT model_number) AS r FROM processed GROUP BY 1)
SELECT pc.country_code, pc.category, pc.models, CAST((2 * (pc.models * 100) * 100 + (pm.r)) // (2 * (pm.r)) AS DOUBLE) / 100.0 AS share
FROM pc JOIN pm USING (country_code)
