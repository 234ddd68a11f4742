SELECT ano, diretoria, count(*) AS n_rows,
       avg(nota_mt) AS avg_mt,
       avg(nota_cn) AS avg_cn,
       avg(nota_ch) AS avg_ch,
       avg(nota_lc) AS avg_lc,
       avg(nota_redacao) AS avg_redacao,
       avg((nota_media IS NULL)::INTEGER) AS share_unscored,
       avg((co_escola IS NULL)::INTEGER) AS share_no_school,
       count(nu_inscricao) - count(DISTINCT nu_inscricao) AS surplus_rows,
       least(20, count(DISTINCT nu_inscricao)) AS sample_size
FROM candidate
GROUP BY ALL
