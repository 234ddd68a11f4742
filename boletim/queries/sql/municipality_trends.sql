WITH mean AS (
  SELECT ano, codigo_municipio, subject, count(*) AS count_inscritos, avg(score) AS mean_score
  FROM sitting
  WHERE codigo_municipio IS NOT NULL
  GROUP BY ALL
)
SELECT m.*, p.mean_score AS previous_mean,
       CASE WHEN abs(m.mean_score - p.mean_score) <= 1e-6 THEN 0 ELSE m.mean_score - p.mean_score END AS delta
FROM mean m
LEFT JOIN mean p ON p.codigo_municipio = m.codigo_municipio AND p.subject = m.subject AND p.ano = m.ano - 1
