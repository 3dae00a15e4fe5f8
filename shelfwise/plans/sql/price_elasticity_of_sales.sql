, weeks AS (
  SELECT country_code, model_number, sum(units_sold) AS q, sum(revenue_local) AS revenue
  FROM unit_sales WHERE revenue_local IS NOT NULL GROUP BY country_code, model_number, date_trunc('week', sold_on)
), logs AS (
  SELECT country_code, model_number, ln(revenue / q) AS x, ln(q) AS y FROM weeks WHERE q > 0 AND revenue > 0
), centred AS (
  SELECT country_code, model_number, x - avg(x) OVER m AS dx, y - avg(y) OVER m AS dy FROM logs WINDOW m AS (PARTITION BY country_code, model_number)
)
SELECT country_code, count(*) AS observations, count(DISTINCT model_number) AS models,
  CASE WHEN sum(dx * dx) >= 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred GROUP BY country_code
