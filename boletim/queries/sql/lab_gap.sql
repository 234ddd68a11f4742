SELECT ano, subject,
       count(*) FILTER (has_lab = 1) AS n_lab,
       count(*) FILTER (has_lab = 0) AS n_no_lab,
       avg(score) FILTER (has_lab = 1) AS mean_lab,
       avg(score) FILTER (has_lab = 0) AS mean_no_lab,
       mean_lab - mean_no_lab AS gap,
       gap / nullif(sqrt((var_samp(score) FILTER (has_lab = 1) * (n_lab - 1)
                          + var_samp(score) FILTER (has_lab = 0) * (n_no_lab - 1)) / (n_lab + n_no_lab - 2)), 0) AS effect_size
FROM sitting
WHERE has_school AND score IS NOT NULL
GROUP BY ano, subject
