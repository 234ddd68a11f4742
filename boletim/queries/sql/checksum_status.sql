SELECT caminho,
       CASE WHEN f.caminho IS NULL THEN 'missing'
            WHEN m.caminho IS NULL THEN 'unlisted'
            WHEN list_contains(m.digests, sha256(f.conteudo)) THEN 'ok'
            ELSE 'mismatch' END AS status,
       sha256(f.conteudo) AS sha256,
       octet_length(f.conteudo) AS n_bytes
FROM landed_files f
FULL JOIN (SELECT caminho, list(lower(sha256)) AS digests FROM file_manifest GROUP BY caminho) m USING (caminho)
