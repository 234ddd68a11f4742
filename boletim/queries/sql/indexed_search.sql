WITH entry AS (
  SELECT 'escola' AS kind, co_escola AS code, no_escola AS name
  FROM census_raw
  WHERE registro_id IN (SELECT max(registro_id) FROM census_raw WHERE co_escola IS NOT NULL GROUP BY co_escola)
  UNION ALL
  SELECT 'municipio', co_municipio, no_municipio FROM municipalities
  UNION ALL
  SELECT DISTINCT 'diretoria', diretoria, diretoria FROM municipalities WHERE diretoria IS NOT NULL
)
SELECT term, kind, row_number() OVER (PARTITION BY term, kind ORDER BY code)::INTEGER AS pos, code, name,
       count(*) OVER (PARTITION BY term, kind) AS n_matches
FROM (SELECT *, unnest(['sao', 'ÁGI', 'de-0', '3500']) AS term FROM entry)
WHERE contains(lower(strip_accents(name)), lower(strip_accents(term)))
   OR kind = 'escola' AND contains(lower(strip_accents(code)), lower(strip_accents(term)))
QUALIFY pos <= 20
