SELECT ano, rede, infra_index,
       count(*) AS n_schools,
       coalesce(sum(count_inscritos), 0)::BIGINT AS n_candidates,
       avg(avg_mt) AS mean_mt,
       count(*) / (SELECT count(*) FROM school y WHERE y.ano = s.ano) AS share_of_year
FROM school s
WHERE ano >= 2021
GROUP BY ano, rede, infra_index
