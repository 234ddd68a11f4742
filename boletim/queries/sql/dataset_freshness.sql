WITH event AS (
  SELECT DISTINCT evento_id, execucao_id, dataset, etapa, status, versao, registrado_em,
         metricas.linhas_gravadas AS rows_written
  FROM lineage_log
),
success AS (
  SELECT * FROM event WHERE status = 'ok'
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY registrado_em DESC, evento_id DESC) = 1
)
SELECT e.dataset, s.registrado_em AS last_update, s.rows_written AS volume, s.versao AS version,
       count(*) FILTER (s.dataset IS NULL OR e.registrado_em > s.registrado_em
                        OR e.registrado_em = s.registrado_em AND e.evento_id > s.evento_id) AS failures_since
FROM event e
LEFT JOIN success s ON s.dataset = e.dataset
GROUP BY ALL
