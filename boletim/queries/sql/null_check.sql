SELECT source, ano, column_name, count(*) AS n_rows, count(*) - count(text) AS n_null,
       n_null / n_rows AS null_share, n_null * 10 <= n_rows * 3 AS passed
FROM (
  SELECT 'exam_raw' AS source, ano, column_name, text
  FROM exam_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ano, recebido_em))))
  UNION ALL
  SELECT 'census_raw', ano, column_name, text
  FROM census_raw UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (ano, registro_id, recebido_em))))
)
GROUP BY source, ano, column_name
