WITH event AS (
  SELECT DISTINCT evento_id, execucao_id, dataset, etapa, status, versao, registrado_em,
         metricas.linhas_gravadas AS rows_written
  FROM lineage_log
),
marked AS (
  SELECT *,
         status <> 'ok' AND row_number() OVER (PARTITION BY execucao_id, dataset
                                               ORDER BY registrado_em DESC, evento_id DESC) = 1 AS unfinished
  FROM event
)
SELECT execucao_id, min(registrado_em) AS started, max(registrado_em) AS ended,
       count(DISTINCT dataset) AS n_datasets,
       count(*) - count(DISTINCT dataset) AS n_retries,
       CASE WHEN bool_or(unfinished) THEN 'stopped' ELSE 'completed' END AS outcome,
       first(dataset ORDER BY registrado_em, evento_id) FILTER (unfinished) AS resume_at,
       coalesce(sum(rows_written) FILTER (status = 'ok'), 0)::BIGINT AS rows_written
FROM marked
GROUP BY execucao_id
