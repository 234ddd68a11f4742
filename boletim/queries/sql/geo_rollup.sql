SELECT CASE grouping(diretoria, codigo_municipio, co_escola)
         WHEN 7 THEN 'ano' WHEN 3 THEN 'diretoria' WHEN 1 THEN 'municipio' ELSE 'escola' END AS level,
       ano, diretoria, codigo_municipio, co_escola,
       count(*) AS n_candidates, count(nota_media) AS n_scored, avg(nota_media) AS nota_media
FROM candidate
GROUP BY ano, ROLLUP (diretoria, codigo_municipio, co_escola)
