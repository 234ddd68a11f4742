WITH choice AS (
  SELECT visao_id, coalesce(list_max(anos), 2025) AS ano,
         list_filter(escolas, lambda code, i: code IS NOT NULL AND list_position(escolas, code) = i) AS codes
  FROM saved_views
)
SELECT v.visao_id,
       unnest(['avg_mt', 'avg_cn', 'avg_ch', 'avg_lc', 'avg_redacao', 'count_inscritos', 'infra_index']) AS metric,
       v.ano,
       unnest([a.avg_mt, a.avg_cn, a.avg_ch, a.avg_lc, a.avg_redacao, a.count_inscritos, a.infra_index]) AS value_1,
       unnest([b.avg_mt, b.avg_cn, b.avg_ch, b.avg_lc, b.avg_redacao, b.count_inscritos, b.infra_index]) AS value_2,
       unnest([c.avg_mt, c.avg_cn, c.avg_ch, c.avg_lc, c.avg_redacao, c.count_inscritos, c.infra_index]) AS value_3
FROM choice v
LEFT JOIN school a ON a.ano = v.ano AND a.co_escola = v.codes[1]
LEFT JOIN school b ON b.ano = v.ano AND b.co_escola = v.codes[2]
LEFT JOIN school c ON c.ano = v.ano AND c.co_escola = v.codes[3]
WHERE len(v.codes) BETWEEN 1 AND 3
