SELECT ano, subject, count(*) AS n_schools, avg(mean) AS mean_of_means, stddev_samp(mean) AS sd_of_means,
       min(mean) AS min_mean, max(mean) AS max_mean
FROM school_subject
GROUP BY ALL
