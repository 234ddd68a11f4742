WITH scored AS (
  SELECT v.visao_id, s.ano, s.co_escola, c.subject, c.score,
         TRY_CAST(regexp_extract(s.nu_latitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE) AS north,
         TRY_CAST(regexp_extract(s.nu_longitude, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$') AS DOUBLE) AS east,
         quantile_cont(c.score, 0.25) OVER own AS q1,
         quantile_cont(c.score, 0.5) OVER own AS median,
         quantile_cont(c.score, 0.75) OVER own AS q3
  FROM (SELECT *, unnest(list_distinct(escolas)) AS chosen FROM saved_views) v
  JOIN school s ON s.co_escola = v.chosen
  JOIN sitting c ON c.ano = s.ano AND c.co_escola = s.co_escola AND c.codigo_municipio = s.codigo_municipio
  WHERE c.score IS NOT NULL
    AND (coalesce(len(v.anos), 0) = 0 OR list_contains(v.anos, s.ano))
    AND (v.rede IS NULL OR lower(v.rede) = lower(s.rede))
    AND (v.diretoria IS NULL OR v.diretoria = s.diretoria)
    AND (v.co_municipio IS NULL OR v.co_municipio = s.codigo_municipio)
    AND (v.faixa_etaria IS NULL OR v.faixa_etaria = c.faixa_etaria)
    AND (v.socio_min IS NULL OR c.socio_index >= v.socio_min)
    AND (v.socio_max IS NULL OR c.socio_index <= v.socio_max)
  WINDOW own AS (PARTITION BY v.visao_id, s.ano, s.co_escola, c.subject)
)
SELECT visao_id, ano, co_escola, subject, count(*) AS n_scored, avg(score) AS mean_score, q1, median, q3,
       min(score) FILTER (inside) AS whisker_low,
       max(score) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers,
       row_number() OVER (PARTITION BY visao_id, ano, subject ORDER BY round(avg(score), 6) DESC, co_escola) AS pos,
       CASE WHEN abs(north) <= 90 THEN north END AS latitude,
       CASE WHEN abs(east) <= 180 THEN east END AS longitude
FROM (
  SELECT *, round(score, 6) BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
  FROM scored
)
GROUP BY visao_id, ano, co_escola, subject, q1, median, q3, north, east
