SELECT papel, ano, co_escola, diretoria, codigo_municipio, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao, count_inscritos
FROM school
JOIN (SELECT DISTINCT papel, diretoria FROM role_grants) USING (diretoria)
