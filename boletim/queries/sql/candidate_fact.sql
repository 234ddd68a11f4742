SELECT aluno_anon_id, ano, codigo_municipio, co_escola, nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao,
       nota_media, socio_index, faixa_etaria, diretoria, rede, has_lab, has_library, has_internet
FROM placed
