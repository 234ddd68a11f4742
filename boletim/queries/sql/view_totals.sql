SELECT v.visao_id, count(c.ano) AS n_candidates, avg(c.nota_mt) AS avg_mt
FROM saved_views v
LEFT JOIN placed c
  ON (coalesce(len(v.anos), 0) = 0 OR list_contains(v.anos, c.ano))
 AND (v.rede IS NULL OR lower(v.rede) = lower(c.rede))
 AND (v.co_municipio IS NULL OR v.co_municipio = c.codigo_municipio)
 AND (v.diretoria IS NULL OR v.diretoria = c.diretoria)
 AND (v.faixa_etaria IS NULL OR v.faixa_etaria = c.faixa_etaria)
 AND (v.socio_min IS NULL OR c.socio_index >= v.socio_min)
 AND (v.socio_max IS NULL OR c.socio_index <= v.socio_max)
GROUP BY v.visao_id
