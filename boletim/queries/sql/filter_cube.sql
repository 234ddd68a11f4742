SELECT ano, grouping(rede, diretoria, faixa_etaria)::INTEGER AS rolled, rede, diretoria, faixa_etaria,
       count(*) AS n_candidates,
       avg(nota_mt) AS avg_mt,
       avg(nota_cn) AS avg_cn,
       avg(nota_ch) AS avg_ch,
       avg(nota_lc) AS avg_lc,
       avg(nota_redacao) AS avg_redacao
FROM placed
GROUP BY ano, CUBE (rede, diretoria, faixa_etaria)
