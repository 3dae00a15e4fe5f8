, ranges AS (
  SELECT DISTINCT market, translate(regexp_replace(model_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
  FROM kept_feed_lines
), sizes AS (
  SELECT market, count(*) AS n FROM ranges GROUP BY market
), likeness AS (
  SELECT a.market AS a, b.market AS b, coalesce(s.n, 0) / (a.n + b.n - coalesce(s.n, 0)) AS alike
  FROM sizes a JOIN sizes b ON a.market <> b.market
  LEFT JOIN (SELECT x.market AS a, y.market AS b, count(*) AS n FROM ranges x JOIN ranges y USING (code) GROUP BY ALL) s ON s.a = a.market AND s.b = b.market
), scored AS (
  SELECT l.a AS country_code, r.code AS model_code, round(sum(l.alike) / any_value(t.total), 6) AS score, count(*) AS markets_listing
  FROM likeness l JOIN ranges r ON r.market = l.b JOIN (SELECT a, sum(alike) AS total FROM likeness GROUP BY a) t ON t.a = l.a
  WHERE NOT EXISTS (SELECT 1 FROM ranges own WHERE own.market = l.a AND own.code = r.code) GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY score DESC, model_code) AS position FROM scored WHERE score > 0
)
SELECT country_code, position, model_code, score, markets_listing FROM placed WHERE position <= 20
