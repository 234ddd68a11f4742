SELECT s.ano, s.rede, s.infra_index,
       count(c.nota_mt) AS n_scored,
       count(*) FILTER (round(s.avg_mt - c.nota_mt, 6) > 100) AS n_behind,
       avg(abs(c.nota_mt - s.avg_mt)) AS mean_distance
FROM candidate c
JOIN school s USING (ano, co_escola, codigo_municipio)
GROUP BY ALL
