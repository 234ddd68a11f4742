SELECT ano, codigo_municipio,
       avg(nota_mt) AS avg_mt,
       avg(nota_cn) AS avg_cn,
       avg(nota_ch) AS avg_ch,
       avg(nota_lc) AS avg_lc,
       avg(nota_redacao) AS avg_redacao,
       count(*) AS count_inscritos
FROM candidate
GROUP BY ALL
