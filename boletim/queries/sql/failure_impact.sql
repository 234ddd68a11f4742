WITH RECURSIVE link AS (
  SELECT DISTINCT dataset, origin
  FROM (SELECT dataset, unnest(origens) AS origin FROM lineage_log WHERE status = 'ok')
  WHERE origin <> dataset
),
path (dataset, hops, cause, visited) AS (
  SELECT dataset, 0, dataset, [dataset]
  FROM lineage_log
  GROUP BY dataset
  HAVING last(status ORDER BY registrado_em, evento_id) <> 'ok'
  UNION ALL
  SELECT l.dataset, p.hops + 1, p.cause, list_append(p.visited, l.dataset)
  FROM path p
  JOIN link l ON l.origin = p.dataset
  WHERE NOT list_contains(p.visited, l.dataset)
)
SELECT dataset, min(hops) AS hops, first(cause ORDER BY hops, cause) AS cause
FROM path
GROUP BY dataset
