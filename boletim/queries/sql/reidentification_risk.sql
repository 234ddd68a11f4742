SELECT ano, codigo_municipio, count(*) AS n_classes, sum(size)::BIGINT AS n_people,
       count(*) FILTER (size = 1) AS n_alone,
       coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS n_below_5,
       min(size) AS min_size,
       n_below_5 / n_people AS share_at_risk
FROM (
  SELECT ano, codigo_municipio, co_escola, faixa_etaria,
         count(DISTINCT nu_inscricao) + count(*) - count(nu_inscricao) AS size
  FROM candidate
  GROUP BY ALL
)
GROUP BY ano, codigo_municipio
