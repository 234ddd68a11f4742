SELECT s.ano, s.co_escola, s.subject, f.n_people IS NULL AS suppressed, f.n_people, f.mean_score
FROM (SELECT ano, co_escola, unnest(['mt', 'cn', 'ch', 'lc', 'redacao']) AS subject FROM school) s
LEFT JOIN (
  SELECT ano, co_escola, subject, count(DISTINCT nu_inscricao) AS n_people, avg(score) AS mean_score
  FROM sitting
  WHERE has_school AND score IS NOT NULL
  GROUP BY ALL
  HAVING n_people >= 10
) f USING (ano, co_escola, subject)
