SELECT *, n_candidates / sum(n_candidates) OVER (PARTITION BY ano, co_escola, subject) AS share
FROM (
  SELECT ano, co_escola, subject, least(floor(score / 50) * 50, 950)::INTEGER AS bin_start, count(*) AS n_candidates
  FROM sitting
  WHERE has_school AND score BETWEEN 0 AND 1000
  GROUP BY ALL
)
