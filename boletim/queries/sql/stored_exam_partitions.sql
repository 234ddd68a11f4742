SELECT ano, codigo_municipio, co_escola, nota_mt, nota_cn, nota_ch, nota_lc, nota_redacao
FROM candidate
WHERE ano IN (2023, 2024) AND codigo_municipio IN ('3524902', '0761688')
