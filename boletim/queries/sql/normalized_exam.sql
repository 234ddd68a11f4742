SELECT ano, codigo_municipio, co_escola, nu_inscricao, tp_sexo, nu_idade,
       nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
FROM candidate
