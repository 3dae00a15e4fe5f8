, s AS (
  SELECT market AS country_code, count(*) AS priced_pairs, count(*) FILTER (WHERE sn > pn) AS swapped
  FROM kept_priced_lines WHERE pn IS NOT NULL AND sn IS NOT NULL GROUP BY 1
)
SELECT country_code, priced_pairs, swapped,
  CAST((2 * swapped * 10000 + priced_pairs) // (2 * priced_pairs) AS DOUBLE) / 100.0 AS swapped_share FROM s
