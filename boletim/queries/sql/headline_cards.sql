WITH of_candidates AS (
  SELECT ano, diretoria, avg(nota_mt) AS avg_mt,
         avg(nota_mt) FILTER (has_lab = 1) - avg(nota_mt) FILTER (has_lab = 0) AS lab_gap
  FROM placed
  WHERE has_school
  GROUP BY ALL
),
of_schools AS (
  SELECT s.ano, s.diretoria, avg(s.socio_index) AS socio_mean, avg(m.sd) AS within_sd
  FROM school s
  LEFT JOIN school_subject m ON m.ano = s.ano AND m.co_escola = s.co_escola AND m.subject = 'mt'
  GROUP BY ALL
)
SELECT s.ano, s.diretoria, c.avg_mt, c.avg_mt - p.avg_mt AS delta_mt, c.lab_gap, s.socio_mean, s.within_sd
FROM of_schools s
LEFT JOIN of_candidates c ON c.ano = s.ano AND c.diretoria IS NOT DISTINCT FROM s.diretoria
LEFT JOIN of_candidates p ON p.ano = s.ano - 1 AND p.diretoria IS NOT DISTINCT FROM s.diretoria
