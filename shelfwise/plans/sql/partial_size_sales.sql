, st AS (
  SELECT country_code, model_number, bool_or(lower(CAST(is_on_sale AS VARCHAR)) IN ('true', '1')) AS any_on, bool_and(lower(CAST(is_on_sale AS VARCHAR)) IN ('true', '1')) AS all_on
  FROM processed GROUP BY 1, 2
)
SELECT country_code, count(*) AS total_models, count(*) FILTER (WHERE any_on) AS models_on_sale,
  count(*) FILTER (WHERE any_on AND NOT all_on) AS models_partly_on_sale
FROM st GROUP BY 1
