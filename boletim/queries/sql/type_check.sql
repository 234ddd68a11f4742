WITH value AS (
  SELECT 'exam_raw' AS source, ano,
         unnest(['tp_sexo', 'nu_idade', 'tp_st_conclusao',
                 'nu_nota_mt', 'nu_nota_cn', 'nu_nota_ch', 'nu_nota_lc', 'nu_nota_redacao']) AS column_name,
         unnest([tp_sexo, nu_idade, tp_st_conclusao,
                 nu_nota_mt, nu_nota_cn, nu_nota_ch, nu_nota_lc, nu_nota_redacao]) AS text
  FROM exam_raw
  UNION ALL
  SELECT 'census_raw', ano, 'qt_matriculas', qt_matriculas FROM census_raw
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(text, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
              AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
         CASE WHEN regexp_full_match(text, '\s*[+-]?\d+\s*') THEN TRY_CAST(text AS INTEGER) END AS whole
  FROM value
)
SELECT source, ano, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       count(text) - count(CASE WHEN column_name LIKE 'nu_nota%' THEN number ELSE whole END) AS n_uncastable,
       n_uncastable * 50 <= n_rows AS passed
FROM parsed
GROUP BY source, ano, column_name
