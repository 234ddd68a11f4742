SELECT ano, subject,
       count(*) FILTER (infra_index <= 1) AS n_low,
       count(*) FILTER (infra_index > 1) AS n_other,
       avg(mean) FILTER (infra_index <= 1) AS mean_low,
       avg(mean) FILTER (infra_index > 1) AS mean_other,
       mean_low - mean_other AS gap
FROM school_subject
GROUP BY ano, subject
