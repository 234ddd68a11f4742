SELECT ano, lower(rede) AS rede, co_escola, nome, codigo_municipio, avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao,
       infra_index, socio_index, count_inscritos
FROM school
