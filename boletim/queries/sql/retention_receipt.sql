SELECT ano, codigo_municipio, CASE WHEN ano > 2020 THEN 'keep' ELSE 'purge' END AS action,
       count(*) AS rows_before,
       count(*) FILTER (ano > 2020) AS rows_after,
       avg(nota_mt) AS avg_mt,
       avg(nota_cn) AS avg_cn,
       avg(nota_ch) AS avg_ch,
       avg(nota_lc) AS avg_lc,
       avg(nota_redacao) AS avg_redacao
FROM typed
GROUP BY ALL
