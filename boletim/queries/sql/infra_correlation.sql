WITH by_factor AS (
  SELECT *,
         unnest(['has_lab', 'has_library', 'has_internet', 'infra_index']) AS factor,
         unnest([has_lab, has_library, has_internet, infra_index]) AS level
  FROM school
),
pair AS (
  SELECT ano, factor, level,
         unnest(['mt', 'cn', 'ch', 'lc', 'redacao']) AS subject,
         unnest([avg_mt, avg_cn, avg_ch, avg_lc, avg_redacao]) AS mean
  FROM by_factor
)
SELECT ano, factor, subject, count(mean) AS n_schools,
       CASE WHEN isfinite(corr(level, mean)) THEN corr(level, mean) END AS r
FROM pair
GROUP BY ALL
