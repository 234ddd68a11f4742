WITH sighting AS (
  SELECT ano, codigo_municipio, co_escola, true AS is_exam,
         EXISTS (FROM census s
                 WHERE s.ano = e.ano AND s.codigo_municipio = e.codigo_municipio AND s.co_escola = e.co_escola) AS met
  FROM typed e
  UNION ALL
  SELECT ano, codigo_municipio, co_escola, false,
         EXISTS (FROM typed e WHERE s.ano = e.ano AND s.codigo_municipio = e.codigo_municipio AND s.co_escola = e.co_escola)
  FROM census s
)
SELECT ano, codigo_municipio,
       count(*) FILTER (is_exam) AS exam_rows,
       count(*) FILTER (NOT is_exam) AS census_rows,
       count(*) FILTER (is_exam AND met) AS matched,
       count(*) FILTER (is_exam AND co_escola IS NULL) AS no_school,
       count(co_escola) FILTER (is_exam AND NOT met) AS unknown_school,
       count(DISTINCT co_escola) FILTER (NOT is_exam AND NOT met) AS idle_schools,
       exam_rows > 0 AND census_rows > 0 AS passed
FROM sighting
GROUP BY ano, codigo_municipio
