, f AS (
  SELECT model_number, min(received_at) AS fr, count(DISTINCT market) AS mt, count(DISTINCT drop_id) AS ds
  FROM kept_feed_lines GROUP BY 1
)
SELECT f.model_number, timezone('UTC', f.fr) AS first_received_at, list_sort(list_distinct(list(k.market))) AS first_markets,
  f.mt AS markets_total, f.ds AS drops_seen
FROM f JOIN kept_feed_lines k ON k.model_number = f.model_number AND k.received_at = f.fr
GROUP BY f.model_number, f.fr, f.mt, f.ds
