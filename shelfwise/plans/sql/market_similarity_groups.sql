, mm AS (SELECT DISTINCT country_code, model_number FROM processed),
sizes AS (SELECT country_code, count(*) AS n FROM mm GROUP BY 1),
shared AS (
  SELECT a.country_code AS x, b.country_code AS y, count(*) AS s
  FROM mm a JOIN mm b ON a.model_number = b.model_number AND a.country_code < b.country_code GROUP BY 1, 2
),
links AS (
  SELECT x, y FROM shared JOIN sizes sx ON sx.country_code = x JOIN sizes sy ON sy.country_code = y
  WHERE s / (sx.n + sy.n - s) >= 0.5
),
edges AS (SELECT x AS a, y AS b FROM links UNION SELECT y, x FROM links UNION SELECT country_code, country_code FROM sizes),
groups AS (
  SELECT a AS country_code, min(b) AS group_id FROM (
    WITH RECURSIVE reach(a, b) AS (
      SELECT a, b FROM edges
      UNION
      SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a
    )
    SELECT a, b FROM reach
  ) GROUP BY a
)
SELECT country_code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
