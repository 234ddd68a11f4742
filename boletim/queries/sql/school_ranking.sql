SELECT ano, side, pos::INTEGER AS pos, co_escola, nome, nota_media
FROM (
  SELECT *, 'top' AS side, row_number() OVER (PARTITION BY ano ORDER BY round(nota_media, 6) DESC, co_escola) AS pos
  FROM school WHERE nota_media IS NOT NULL
  UNION ALL
  SELECT *, 'bottom', row_number() OVER (PARTITION BY ano ORDER BY round(nota_media, 6), co_escola)
  FROM school WHERE nota_media IS NOT NULL
)
WHERE pos <= 10
