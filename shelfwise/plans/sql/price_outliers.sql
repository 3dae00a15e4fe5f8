, pts AS (
  SELECT country_code, model_number, current_price_usd, ln(current_price_usd) AS x
  FROM price_points WHERE current_price_usd > 0
), centre AS (SELECT model_number, median(x) AS m FROM pts GROUP BY 1 HAVING count(*) >= 5),
dev AS (SELECT p.*, abs(p.x - c.m) AS ad FROM pts p JOIN centre c USING (model_number)),
spread AS (SELECT model_number, median(ad) AS d FROM dev GROUP BY 1 HAVING median(ad) > 0)
SELECT country_code, model_number, current_price_usd, ad / (1.4826 * d) AS robust_z
FROM dev JOIN spread USING (model_number)
WHERE ad / (1.4826 * d) > 3.5
