SELECT country_code, count(*) AS total_rows, count(DISTINCT model_number) AS total_models
FROM processed WHERE exchange_rate_to_usd IS NULL GROUP BY 1 ORDER BY total_rows DESC, country_code
