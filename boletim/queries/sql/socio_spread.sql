SELECT ano, rede, count(*) AS n_schools, avg(socio_index) AS socio_mean, stddev_samp(socio_index) AS socio_sigma
FROM school
WHERE socio_index IS NOT NULL
GROUP BY ALL
