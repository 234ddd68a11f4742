SELECT aluno_anon_id, ano, nota_media, socio_index,
       CASE WHEN socio_index = 1 THEN 5 ELSE floor(socio_index * 5)::INTEGER + 1 END AS socio_bucket,
       faixa_etaria
FROM candidate
