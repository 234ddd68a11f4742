SELECT aluno_anon_id, ano, codigo_municipio, co_escola, nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
FROM typed
