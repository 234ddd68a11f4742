SELECT ano, factor,
       count(*) FILTER (has = 1) AS n_gained,
       count(*) FILTER (has = 0) AS n_control,
       avg(change) FILTER (has = 1) AS change_gained,
       avg(change) FILTER (has = 0) AS change_control,
       change_gained - change_control AS effect
FROM (
  SELECT s.ano, s.avg_mt - p.avg_mt AS change,
         unnest(['laboratorio_ciencias', 'biblioteca', 'internet']) AS factor,
         unnest([p.has_lab, p.has_library, p.has_internet]) AS had,
         unnest([s.has_lab, s.has_library, s.has_internet]) AS has
  FROM school s
  JOIN school p ON p.co_escola = s.co_escola AND p.ano = s.ano - 1
)
WHERE had = 0 AND change IS NOT NULL
GROUP BY ano, factor
