SELECT co_escola, ano, codigo_municipio, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao,
       count_inscritos, infra_index, socio_index
FROM school
WHERE ano IN (SELECT ano FROM gate GROUP BY ano HAVING bool_and(passed))
