SELECT *
FROM (
  SELECT aluno_anon_id, ano, codigo_municipio, co_escola,
         concat_ws(',',
           CASE WHEN age < 10 OR age > 100 THEN 'age_range' END,
           CASE WHEN nu_inscricao IS NULL THEN 'no_registration' END,
           CASE WHEN len(list_filter([nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao], lambda x: x < 0 OR x > 1000)) > 0
                THEN 'score_range' END,
           CASE WHEN NOT EXISTS (FROM municipalities m WHERE m.co_municipio = c.codigo_municipio)
                THEN 'unknown_municipality' END,
           CASE WHEN co_escola IS NOT NULL
                 AND NOT EXISTS (FROM census_raw s WHERE s.ano = c.ano AND s.co_escola = c.co_escola)
                THEN 'unknown_school' END) AS broken
  FROM typed c
)
WHERE broken <> ''
