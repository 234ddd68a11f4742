SELECT s.co_escola, s.ano, s.avg_mt, s.avg_cn, s.avg_ch, s.avg_lc, s.avg_redacao, s.count_inscritos, s.infra_index,
       CASE WHEN abs(s.avg_mt - p.avg_mt) <= 1e-6 THEN 0 ELSE s.avg_mt - p.avg_mt END AS delta_mt,
       s.infra_index - p.infra_index AS delta_infra
FROM school s
LEFT JOIN school p ON p.co_escola = s.co_escola AND p.ano = s.ano - 1
