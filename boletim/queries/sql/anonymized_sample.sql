SELECT ano, codigo_municipio,
       row_number() OVER (PARTITION BY ano, codigo_municipio ORDER BY aluno_anon_id)::INTEGER AS pos,
       aluno_anon_id, count(*) AS n_rows,
       avg(nota_mt) AS nota_mt,
       avg(nota_cn) AS nota_cn,
       avg(nota_ch) AS nota_ch,
       avg(nota_lc) AS nota_lc,
       avg(nota_redacao) AS nota_redacao
FROM typed
WHERE aluno_anon_id IS NOT NULL
GROUP BY ano, codigo_municipio, aluno_anon_id
QUALIFY pos <= 10
