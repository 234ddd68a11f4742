WITH scored AS (
  SELECT ano, co_escola, nota_mt,
         quantile_cont(nota_mt, 0.25) OVER own AS q1,
         quantile_cont(nota_mt, 0.5) OVER own AS median,
         quantile_cont(nota_mt, 0.75) OVER own AS q3
  FROM placed
  WHERE has_school AND nota_mt IS NOT NULL
  WINDOW own AS (PARTITION BY ano, co_escola)
)
SELECT ano, co_escola, count(*) AS n_scored, q1, median, q3,
       min(nota_mt) FILTER (inside) AS whisker_low,
       max(nota_mt) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM (
  SELECT *, round(nota_mt, 6) BETWEEN round(q1 - 1.5 * (q3 - q1), 6) AND round(q3 + 1.5 * (q3 - q1), 6) AS inside
  FROM scored
)
GROUP BY ALL
