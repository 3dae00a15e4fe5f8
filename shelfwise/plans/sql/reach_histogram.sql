, buckets AS (
  SELECT CASE WHEN num_countries = 1 THEN '1' WHEN num_countries <= 9 THEN '2-9' ELSE '10+' END AS reach_bucket,
    count(*) AS models FROM (SELECT model_number, count(DISTINCT country_code) AS num_countries, max(country_code) AS exclusive_country FROM processed GROUP BY 1) GROUP BY 1
)
SELECT reach_bucket, models, CAST((2 * (models * 100) * 100 + ((SELECT sum(models) FROM buckets))) // (2 * ((SELECT sum(models) FROM buckets))) AS DOUBLE) / 100.0 AS share FROM buckets
