SELECT ano, co_escola, infra_index, avg_mt, delta, sigma, delta / sigma AS z
FROM measured
WHERE infra_index <= 1 AND sigma > 0 AND delta / sigma <= -0.8
