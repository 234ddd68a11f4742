WITH event AS (
  SELECT DISTINCT evento_id, execucao_id, dataset, etapa, status, versao, registrado_em,
         metricas.linhas_gravadas AS rows_written
  FROM lineage_log
)
SELECT evento_id, dataset,
       row_number() OVER (PARTITION BY dataset ORDER BY registrado_em, evento_id)::INTEGER AS seq,
       etapa, status, versao, registrado_em, rows_written,
       CASE WHEN status = 'ok'
            THEN rows_written - lag(rows_written) OVER (PARTITION BY dataset, status ORDER BY registrado_em, evento_id)
       END AS rows_change
FROM event
