"""Column names, accepted values and schemas of the exam and census datasets."""

from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

# Mathematics, natural sciences, humanities, languages and the essay.
SUBJECTS = ("mt", "cn", "ch", "lc", "redacao")
RAW_SCORES = tuple(f"nu_nota_{subject}" for subject in SUBJECTS)
SCORES = tuple(f"nota_{subject}" for subject in SUBJECTS)
MEANS = tuple(f"avg_{subject}" for subject in SUBJECTS)
SCORE_RANGE = (0, 1000)

# Aliases of each key column in the source files, in order of precedence.
EXAM_MUNICIPALITY = ("co_municipio_inscricao", "co_municipio_prova", "co_municipio")
CENSUS_MUNICIPALITY = ("co_municipio", "co_municipio_escola", "cod_municipio")
CENSUS_SCHOOL = ("co_escola", "co_entidade")

# Census infrastructure columns, the flags derived from them, and the values parsed as true.
FLAG_SOURCES = {
    "laboratorio_ciencias": "has_lab",
    "biblioteca": "has_library",
    "internet": "has_internet",
}
FLAGS = tuple(FLAG_SOURCES.values())
TRUTHY_VALUES = ("1", "SIM", "S", "True", "true")

# School networks by their census code.
NETWORKS = {"2": "Estadual", "3": "Municipal", "4": "Privada"}

# Socio-economic questionnaire items with the inclusive range of valid answers.
SOCIO_ITEMS = {"socio_renda": (0, 16), "socio_escolaridade": (0, 8)}

# Identifying and demographic fields (PII) that must not appear in published tables.
PERSONAL_FIELDS = ("nu_inscricao", "tp_sexo", "nu_idade")

# Metadata columns added during ingestion; they are not part of the source data.
LOAD_COLUMNS = ("registro_id", "recebido_em")

# Composite join key between candidates and schools; all three columns must match.
SCHOOL_KEY = ("ano", "co_escola", "codigo_municipio")
PARTITION_COLUMNS = ("ano", "codigo_municipio")
MART_COLUMNS = (
    "co_escola",
    "codigo_municipio",
    "ano",
    *FLAGS,
    *MEANS,
    "count_inscritos",
    "infra_index",
)

# Source schemas, with the types declared in each dataset's data dictionary.
EXAM_SCHEMA = (
    StructType()
    .add("nu_inscricao", StringType())
    .add("co_municipio_prova", StringType())
    .add("no_municipio_prova", StringType())
    .add("sg_uf_prova", StringType())
    .add("tp_sexo", IntegerType())
    .add("nu_idade", IntegerType())
    .add("nu_nota_mt", DoubleType())
    .add("nu_nota_cn", DoubleType())
    .add("nu_nota_ch", DoubleType())
    .add("nu_nota_lc", DoubleType())
    .add("nu_nota_redacao", DoubleType())
    .add("tp_st_conclusao", IntegerType())
    .add("co_escola", StringType())
)
CENSUS_SCHEMA = (
    StructType()
    .add("co_escola", StringType())
    .add("nu_cep", StringType())
    .add("no_municipio", StringType())
    .add("co_municipio", StringType())
    .add("sg_uf", StringType())
    .add("laboratorio_ciencias", StringType())
    .add("biblioteca", StringType())
    .add("internet", StringType())
    .add("qt_matriculas", IntegerType())
    .add("tp_dependencia", StringType())
)

# Raw table schemas, in which source fields are still unparsed strings.
EXAM_RAW_DDL = """
    nu_inscricao string, ano int, co_municipio_prova string, no_municipio_prova string, sg_uf_prova string,
    tp_sexo string, nu_idade string, nu_nota_mt string, nu_nota_cn string, nu_nota_ch string, nu_nota_lc string,
    nu_nota_redacao string, tp_st_conclusao string, co_escola string, socio_renda string,
    socio_escolaridade string, recebido_em timestamp
"""
CENSUS_RAW_DDL = """
    registro_id bigint, ano int, co_escola string, no_escola string, nu_cep string, no_municipio string,
    co_municipio string, sg_uf string, laboratorio_ciencias string, biblioteca string, internet string,
    qt_matriculas string, tp_dependencia string, nu_latitude string, nu_longitude string, recebido_em timestamp
"""
ACCESS_LOG_DDL = """
    acesso_id bigint, usuario_id bigint, relatorio string, acao string, diretoria string,
    acessado_em timestamp, recebido_em timestamp
"""
