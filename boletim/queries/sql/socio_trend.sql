WITH point AS (
  SELECT ano, co_escola, socio_index, nota_media FROM school WHERE socio_index IS NOT NULL AND nota_media IS NOT NULL
),
line AS (
  SELECT ano, regr_slope(nota_media, socio_index) AS slope, regr_intercept(nota_media, socio_index) AS intercept,
         CASE WHEN min(nota_media) < max(nota_media) THEN pow(corr(nota_media, socio_index), 2) END AS r2
  FROM point
  GROUP BY ano
  HAVING min(socio_index) < max(socio_index)
)
SELECT *, intercept + slope * socio_index AS fitted, nota_media - fitted AS residual
FROM point LEFT JOIN line USING (ano)
