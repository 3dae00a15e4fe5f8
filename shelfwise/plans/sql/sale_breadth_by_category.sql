, st AS (
  SELECT country_code, category, model_number, bool_or(lower(CAST(is_on_sale AS VARCHAR)) IN ('true', '1')) AS any_on
  FROM processed GROUP BY 1, 2, 3
), agg AS (
  SELECT country_code, category, count(*) AS total_models, count(*) FILTER (WHERE any_on) AS models_on_sale
  FROM st GROUP BY 1, 2
)
SELECT country_code, category, total_models, models_on_sale,
  CAST((2 * (models_on_sale * 100) * 100 + (total_models)) // (2 * (total_models)) AS DOUBLE) / 100.0 AS sale_percentage FROM agg
