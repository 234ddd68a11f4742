SELECT a.acesso_id, a.usuario_id, a.relatorio, a.diretoria, a.acessado_em,
       CASE WHEN a.usuario_id IS NULL THEN 'anonymous'
            WHEN u.usuario_id IS NULL THEN 'unknown_user'
            WHEN coalesce(len(list_distinct(u.papeis)), 0) = 0 THEN 'no_role'
            ELSE 'not_granted' END AS reason
FROM (SELECT DISTINCT ON (acesso_id) * FROM access_log) a
LEFT JOIN dashboard_users u ON u.usuario_id = a.usuario_id
WHERE a.diretoria IS NOT NULL
  AND NOT EXISTS (FROM role_grants g WHERE g.diretoria = a.diretoria AND list_contains(u.papeis, g.papel))
