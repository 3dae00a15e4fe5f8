, km AS (
  SELECT drop_id, replace(replace(file_name, '.csv', ''), 'Shop_', '') AS market FROM classified_files WHERE status = 'kept'
), known AS (SELECT list_sort(list_distinct(list(market))) AS k FROM km),
drops AS (SELECT DISTINCT drop_id FROM feed_files),
got AS (SELECT drop_id, list_distinct(list(market)) AS g FROM km GROUP BY 1),
rej AS (SELECT drop_id, count(*) AS r FROM classified_files WHERE status = 'rejected' GROUP BY 1)
SELECT d.drop_id, CAST(len(coalesce(g.g, [])) AS BIGINT) AS markets_received,
  list_sort([x FOR x IN known.k IF NOT list_contains(coalesce(g.g, []), x)]) AS markets_missing,
  coalesce(rej.r, 0) AS rejected_files
FROM drops d CROSS JOIN known LEFT JOIN got g USING (drop_id) LEFT JOIN rej USING (drop_id)
