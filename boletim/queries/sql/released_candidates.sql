WITH allowed AS (
  SELECT * FROM candidate c
  WHERE ano > 2020 AND NOT EXISTS (SELECT 1 FROM erasure_requests r WHERE trim(r.nu_inscricao, ' ') = c.nu_inscricao)
),
at_0 AS (
  SELECT *, count(DISTINCT nu_inscricao) OVER (PARTITION BY ano, codigo_municipio, co_escola, faixa_etaria) >= 5 AS in_0
  FROM allowed
),
at_1 AS (
  SELECT *, count(DISTINCT nu_inscricao) OVER (PARTITION BY ano, codigo_municipio, co_escola, in_0) >= 5 AS in_1
  FROM at_0
),
at_2 AS (
  SELECT *, count(DISTINCT nu_inscricao) OVER (PARTITION BY ano, codigo_municipio, in_0, in_1) >= 5 AS in_2 FROM at_1
),
at_3 AS (
  SELECT *, CASE WHEN in_0 THEN 0 WHEN in_1 THEN 1 WHEN in_2 THEN 2
                 WHEN count(DISTINCT nu_inscricao) OVER (PARTITION BY ano, in_0, in_1, in_2) >= 5 THEN 3 END AS level
  FROM at_2
)
SELECT aluno_anon_id, ano, level,
       CASE WHEN level < 3 THEN codigo_municipio END AS codigo_municipio,
       CASE WHEN level < 2 THEN co_escola END AS co_escola,
       CASE WHEN level < 1 THEN faixa_etaria END AS faixa_etaria,
       nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
FROM at_3
WHERE level IS NOT NULL
