SELECT ano,
       row_number() OVER (PARTITION BY ano ORDER BY round(expected_return, 6) DESC, co_escola)::INTEGER AS pos,
       co_escola, avg_mt, count_inscritos, infra_index, expected_return
FROM measured
WHERE round(expected_return, 6) > 0
QUALIFY pos <= 5
