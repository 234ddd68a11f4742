SELECT ano, subject, count(*) AS n_schools, sum(n)::BIGINT AS n_scored, avg(sd) AS mean_sd
FROM school_subject
WHERE n >= 2
GROUP BY ALL
