SELECT model_number, count(DISTINCT country_code) AS num_countries, max(country_code) AS exclusive_country FROM processed GROUP BY 1
