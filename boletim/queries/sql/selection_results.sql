SELECT v.visao_id, s.ano, count(DISTINCT s.co_escola) AS n_schools, count(c.ano) AS n_candidates,
       avg(c.nota_mt) AS avg_mt,
       avg(c.nota_cn) AS avg_cn,
       avg(c.nota_ch) AS avg_ch,
       avg(c.nota_lc) AS avg_lc,
       avg(c.nota_redacao) AS avg_redacao
FROM (SELECT visao_id, anos, unnest(list_distinct(escolas)) AS co_escola FROM saved_views) v
JOIN school s ON s.co_escola = v.co_escola AND (coalesce(len(v.anos), 0) = 0 OR list_contains(v.anos, s.ano))
LEFT JOIN candidate c ON c.ano = s.ano AND c.co_escola = s.co_escola AND c.codigo_municipio = s.codigo_municipio
GROUP BY ALL
