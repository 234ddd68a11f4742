SELECT ano, co_escola, nome, rede, codigo_municipio, diretoria, has_lab, has_library, has_internet, infra_index,
       avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao, nota_media, socio_index, count_inscritos
FROM school
