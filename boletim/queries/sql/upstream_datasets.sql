WITH RECURSIVE link AS (
  SELECT DISTINCT dataset, origin
  FROM (SELECT dataset, unnest(origens) AS origin FROM lineage_log WHERE status = 'ok')
  WHERE origin <> dataset
),
path (dataset, ancestor, hops, visited) AS (
  SELECT dataset, origin, 1, [dataset, origin] FROM link
  UNION ALL
  SELECT p.dataset, l.origin, p.hops + 1, list_append(p.visited, l.origin)
  FROM path p
  JOIN link l ON l.dataset = p.ancestor
  WHERE NOT list_contains(p.visited, l.origin)
)
SELECT dataset, ancestor, min(hops) AS hops, ancestor NOT IN (SELECT dataset FROM link) AS is_source
FROM path
GROUP BY dataset, ancestor
