WITH mean AS (
  SELECT ano, subject, count(score) AS n_scored, avg(score) AS mean_score
  FROM (SELECT ano, subject, score FROM sitting UNION ALL SELECT ano, 'media', nota_media FROM candidate)
  GROUP BY ALL
)
SELECT m.*, m.mean_score - p.mean_score AS delta
FROM mean m
LEFT JOIN mean p ON p.subject = m.subject AND p.ano = m.ano - 1
