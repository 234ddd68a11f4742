SELECT source, ano, key_value, sum(n)::BIGINT AS n_rows, n_rows - 1 AS surplus, count(*) AS n_variants
FROM (
  SELECT 'exam_raw' AS source, ano, sha256('sal-teste' || nu_inscricao) AS key_value, n
  FROM (SELECT * EXCLUDE (recebido_em), count(*) AS n FROM exam_raw GROUP BY ALL)
  UNION ALL
  SELECT 'census_raw', ano, co_escola, n
  FROM (SELECT * EXCLUDE (registro_id, recebido_em), count(*) AS n FROM census_raw GROUP BY ALL)
)
WHERE key_value IS NOT NULL
GROUP BY source, ano, key_value
HAVING sum(n) > 1
