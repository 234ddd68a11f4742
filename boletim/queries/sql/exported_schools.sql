SELECT ano, co_escola, nullif(nome, '') AS nome, codigo_municipio, socio_index,
       avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao, count_inscritos
FROM school
WHERE ano IN (2023, 2024, 2025) AND tp_dependencia = '2' AND socio_index BETWEEN 0.3::DOUBLE AND 0.6::DOUBLE
