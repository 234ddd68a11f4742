SELECT registro_id, ano, co_escola, codigo_municipio, has_lab, has_library, has_internet, infra_index
FROM census
