SELECT ano, co_escola, action, shortfall, shortfall * count_inscritos * (3 - infra_index) AS impact
FROM (
  SELECT *,
         CASE WHEN below < 1e-6 THEN 0 ELSE below END AS shortfall,
         unnest(['laboratorio', 'conectividade', 'formacao_docente']) AS action,
         unnest([has_lab = 0, has_internet = 0, below >= 1e-6]) AS applies
  FROM measured
)
WHERE applies
