SELECT ano,
       CASE WHEN socio_index = 1 THEN 5 ELSE floor(socio_index * 5)::INTEGER + 1 END AS bucket,
       count(*) AS n_scored,
       avg(nota_mt) AS avg_mt,
       count(*) FILTER (has_lab = 1) AS n_lab,
       avg(nota_mt) FILTER (has_lab = 1) - avg(nota_mt) FILTER (has_lab = 0) AS lab_gap
FROM placed
WHERE has_school AND nota_mt IS NOT NULL
GROUP BY ALL
