WITH typed AS (
  SELECT *,
         co_municipio_prova AS codigo_municipio,
         sha256('sal-teste' || nu_inscricao) AS aluno_anon_id,
         CASE WHEN regexp_full_match(nu_nota_mt, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(nu_nota_mt AS DOUBLE)) THEN TRY_CAST(nu_nota_mt AS DOUBLE) END AS nota_mt,
         CASE WHEN regexp_full_match(nu_nota_cn, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(nu_nota_cn AS DOUBLE)) THEN TRY_CAST(nu_nota_cn AS DOUBLE) END AS nota_cn,
         CASE WHEN regexp_full_match(nu_nota_ch, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(nu_nota_ch AS DOUBLE)) THEN TRY_CAST(nu_nota_ch AS DOUBLE) END AS nota_ch,
         CASE WHEN regexp_full_match(nu_nota_lc, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(nu_nota_lc AS DOUBLE)) THEN TRY_CAST(nu_nota_lc AS DOUBLE) END AS nota_lc,
         CASE WHEN regexp_full_match(nu_nota_redacao, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(nu_nota_redacao AS DOUBLE)) THEN TRY_CAST(nu_nota_redacao AS DOUBLE) END AS nota_redacao,
         CASE WHEN regexp_full_match(nu_idade, '\s*[+-]?\d+\s*') THEN TRY_CAST(nu_idade AS INTEGER) END AS age,
         CASE WHEN regexp_full_match(socio_renda, '\s*[+-]?\d+\s*') THEN TRY_CAST(socio_renda AS INTEGER) END AS income,
         CASE WHEN regexp_full_match(socio_escolaridade, '\s*[+-]?\d+\s*') THEN TRY_CAST(socio_escolaridade AS INTEGER) END AS schooling
  FROM exam_raw
),
-- Every exam row with its features.
candidate AS (
  SELECT *,
         list_avg([nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao]) AS nota_media,
         list_avg([CASE WHEN income BETWEEN 0 AND 16 THEN income / 16 END,
                   CASE WHEN schooling BETWEEN 0 AND 8 THEN schooling / 8 END]) AS socio_index,
         CASE WHEN age <= 17 THEN '<=17' WHEN age <= 19 THEN '18-19'
              WHEN age <= 24 THEN '20-24' WHEN age >= 25 THEN '>=25' END AS faixa_etaria,
         (SELECT m.diretoria FROM municipalities m WHERE m.co_municipio = codigo_municipio) AS diretoria
  FROM typed
),
-- Every census row with its flags.
census AS (
  SELECT *,
         no_escola AS nome,
         co_municipio AS codigo_municipio,
         CASE tp_dependencia WHEN '2' THEN 'Estadual' WHEN '3' THEN 'Municipal' WHEN '4' THEN 'Privada' END AS rede,
         coalesce(laboratorio_ciencias IN ('1', 'SIM', 'S', 'True', 'true'), false)::INTEGER AS has_lab,
         coalesce(biblioteca IN ('1', 'SIM', 'S', 'True', 'true'), false)::INTEGER AS has_library,
         coalesce(internet IN ('1', 'SIM', 'S', 'True', 'true'), false)::INTEGER AS has_internet,
         has_lab + has_library + has_internet AS infra_index
  FROM census_raw
),
results AS (
  SELECT ano, co_escola, codigo_municipio,
         avg(nota_mt) AS avg_mt,
         avg(nota_cn) AS avg_cn,
         avg(nota_ch) AS avg_ch,
         avg(nota_lc) AS avg_lc,
         avg(nota_redacao) AS avg_redacao,
         avg(nota_media) AS nota_media,
         avg(socio_index) AS socio_index,
         count(*) AS count_inscritos
  FROM candidate
  GROUP BY ALL
),
-- Every census row that has a municipality, with the results of its candidates.
mart AS (
  SELECT * FROM census LEFT JOIN results USING (ano, co_escola, codigo_municipio) WHERE codigo_municipio IS NOT NULL
),
-- The census row in force per school and year, with its district and the results of its candidates.
school AS (
  SELECT s.*, r.* EXCLUDE (ano, co_escola, codigo_municipio), m.diretoria
  FROM census s
  LEFT JOIN results r ON r.ano = s.ano AND r.co_escola = s.co_escola AND r.codigo_municipio = s.codigo_municipio
  LEFT JOIN municipalities m ON m.co_municipio = s.codigo_municipio
  WHERE s.registro_id IN (SELECT max(registro_id) FROM census_raw WHERE co_escola IS NOT NULL GROUP BY ano, co_escola)
),
-- Every candidate with the attributes of their school, if they have one.
placed AS (
  SELECT c.*, s.registro_id IS NOT NULL AS has_school, s.rede, s.has_lab, s.has_library, s.has_internet, s.infra_index
  FROM candidate c
  LEFT JOIN school s ON s.ano = c.ano AND s.co_escola = c.co_escola AND s.codigo_municipio = c.codigo_municipio
),
-- The same with a row per subject, also where the score is missing.
sitting AS (
  SELECT *,
         unnest(['mt', 'cn', 'ch', 'lc', 'redacao']) AS subject,
         unnest([nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao]) AS score
  FROM placed
),
-- Every school and subject with at least one score.
school_subject AS (
  SELECT ano, co_escola, subject, has_lab, has_library, has_internet, infra_index,
         count(*) AS n, avg(score) AS mean, stddev_samp(score) AS sd
  FROM sitting
  WHERE has_school AND score IS NOT NULL
  GROUP BY ALL
),
-- Every school with a maths mean, measured against its year and its previous year.
measured AS (
  SELECT s.*,
         avg(s.avg_mt) OVER (PARTITION BY s.ano) - s.avg_mt AS below,
         below * s.count_inscritos * (3 - s.infra_index) AS expected_return,
         stddev_samp(s.avg_mt) OVER (PARTITION BY s.ano) AS sigma,
         s.avg_mt - p.avg_mt AS delta
  FROM school s
  LEFT JOIN school p ON p.co_escola = s.co_escola AND p.ano = s.ano - 1
  WHERE s.avg_mt IS NOT NULL
),
-- The five checks of the quality gate per year.
gate AS (
  SELECT *, coalesce(CASE WHEN threshold = 1 THEN observed >= threshold ELSE observed <= threshold END, false) AS passed
  FROM (
    SELECT ano,
           unnest(['exam_rows', 'census_rows', 'no_maths', 'exam_surplus', 'census_surplus']) AS check_name,
           unnest([coalesce(e.n, 0), coalesce(c.n, 0), e.unscored / e.n, e.surplus / e.n, c.surplus / c.n]) AS observed,
           unnest([1, 1, 0.4, 0.05, 0.25]::DOUBLE[]) AS threshold
    FROM (SELECT ano, count(*) AS n, count(*) - count(nota_mt) AS unscored,
                 count(nu_inscricao) - count(DISTINCT nu_inscricao) AS surplus
          FROM typed GROUP BY ano) e
    FULL JOIN (SELECT ano, count(*) AS n, count(co_escola) - count(DISTINCT co_escola) AS surplus
               FROM census_raw GROUP BY ano) c USING (ano)
  )
)
