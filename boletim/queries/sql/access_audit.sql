SELECT usuario_id, relatorio, count(*) AS n_accesses,
       count(*) FILTER (acao IN ('exportar_csv', 'exportar_pdf')) AS n_exports,
       count(DISTINCT diretoria) AS n_districts,
       min(acessado_em) AS first_access, max(acessado_em) AS last_access
FROM (SELECT DISTINCT ON (acesso_id) * FROM access_log)
GROUP BY ALL
