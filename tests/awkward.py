"""Small edge-case input tables with nulls, duplicates, ties, malformed values and special characters.

All data is synthetic, including the registration numbers and the corrupt files.
"""

import hashlib
import io
import random
import zipfile
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from boletim.layout import ACCESS_LOG_DDL, CENSUS_RAW_DDL, EXAM_RAW_DDL, RAW_SCORES
from tests.support import create_arrow_table, utc

LANDED_DDL = """
    caminho string, remessa_id bigint, conjunto string, ano int, separador string, codificacao string,
    conteudo binary, recebido_em timestamp
"""
MANIFEST_DDL = "caminho string, sha256 string, publicado_em timestamp"
LINEAGE_DDL = """
    evento_id bigint, execucao_id bigint, dataset string, etapa string, origens array<string>, versao string,
    status string, metricas struct<linhas_lidas: bigint, linhas_gravadas: bigint>, mensagem string,
    registrado_em timestamp
"""
VIEWS_DDL = """
    visao_id bigint, usuario_id bigint, anos array<int>, rede string, diretoria string, co_municipio string,
    faixa_etaria string, socio_min double, socio_max double, escolas array<string>, criado_em timestamp
"""
MUNICIPALITIES_DDL = "co_municipio string, no_municipio string, sg_uf string, diretoria string, geometria string"

SQUARE_GEOJSON = (
    '{"type": "Polygon",\n "coordinates": [[[0, 0], [1.25, 0], [1, 1], [0, 0]]]}'
)
MUNICIPALITIES = [
    ("3524902", "São Tomé", "XA", "DE-01", SQUARE_GEOJSON),
    ("0761688", 'Vila "Ágil"', "XA", "DE-02", SQUARE_GEOJSON[:-9]),
    ("a/b=c%20:é", "São Bento", "XB", "DE-02", None),
    ("", "Sem código", "XB", None, "[1, 2]"),
    ("9", "Vazia", "XB", "de-03", SQUARE_GEOJSON + " and more"),
]
MUNICIPALITY_CODES = [
    "3524902",
    "3524902",
    "0761688",
    "a/b=c%20:é",
    "",
    "3524902 ",
    "7777777",
    None,
]
SCHOOL_CODES = [f"350{n}" for n in range(14)] + ["007", " 3500", "", "É", "z"]
MALFORMED_SCORES = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "512,3",
    "5.1.2",
    "1d",
    "0x10",
    "AUSENTE",
    'a "b", c',
]
EDGE_SCORES = [
    "0",
    "1000",
    "1000.1",
    "-1",
    " 50 ",
    "5e2",
    "+.5",
    "500.",
    "949.99",
    "500.1",
    "500.1",
    "500.1",
]
AGES = [
    "17",
    "17",
    "18",
    "19",
    "20",
    "24",
    "25",
    " 16 ",
    "+30",
    "9",
    "101",
    "-3",
    "17.0",
    "ND",
    "",
    "2147483648",
    None,
]
FLAG_VALUES = ["1", "SIM", "S", "True", "true", "0", "Sim", "TRUE", " 1", "", None]
SCHOOL_NAMES = [
    "São José",
    "SÃO JOSÉ ",
    "São Ágita",
    'Escola "A", b',
    " back\\slash",
    "two\nlines",
    "",
    None,
]
YEARS = [2019, 2020, 2021, 2023, 2024, 2025]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    census_rows = _generate_census_rows(rng)
    exam_rows = _generate_exam_rows(rng, census_rows)
    files = build_edge_case_files()
    tables = {
        "exam_raw": (EXAM_RAW_DDL, exam_rows),
        "census_raw": (CENSUS_RAW_DDL, census_rows),
        "municipalities": (MUNICIPALITIES_DDL, MUNICIPALITIES),
        "landed_files": (LANDED_DDL, files),
        "file_manifest": (MANIFEST_DDL, build_edge_case_manifest(files)),
        "lineage_log": (LINEAGE_DDL, _generate_lineage_rows(rng)),
        "access_log": (ACCESS_LOG_DDL, _generate_access_rows(rng)),
        "saved_views": (VIEWS_DDL, _generate_view_rows(rng)),
        "dashboard_users": (
            "usuario_id bigint, apelido string, papeis array<string>",
            [
                (n, f"user{n}", roles)
                for n, roles in enumerate(
                    [None, [], [None], ["a", "a", None], ["A"], ["a", "b/c"]]
                )
            ],
        ),
        "role_grants": (
            "papel string, diretoria string",
            [
                ("a", "DE-01"),
                ("a", "DE-01"),
                ("b/c", "DE-02"),
                ("b/c", "DE-01"),
                ("", "DE-02"),
                ("A", None),
                ("A", "de-01"),
            ],
        ),
        "erasure_requests": (
            "pedido_id bigint, nu_inscricao string, pedido_em timestamp",
            [
                (n, registration_number, utc(2026, 1, 1))
                for n, registration_number in enumerate(
                    ["5", " 5 ", "8  ", "\t9", None, "nobody", "", "1"]
                )
            ],
        ),
    }
    for name, (ddl, rows) in tables.items():
        pq.write_table(create_arrow_table(ddl, rows), output_dir / f"{name}.parquet")


def _generate_arrival_time(rng: random.Random, year: int):
    """Return a timestamp near a year boundary, where UTC and the test session's time zone can disagree on the year."""
    return utc(year + rng.choice([1, 1, 2]), 1, 1) + timedelta(
        microseconds=rng.choice([-1, 0, 1, 10**10, 10**12])
    )


def _generate_census_rows(rng: random.Random) -> list[dict]:
    municipality_by_school = {
        school: rng.choice(MUNICIPALITY_CODES) for school in SCHOOL_CODES
    }
    keys = [
        (year, school)
        for year in (*YEARS[1:], 2026)
        for school in SCHOOL_CODES
        if rng.random() < 0.9
    ]
    keys += (
        rng.sample(keys, 14)
        + [(2021, "3501")] * 8
        + [(year, None) for year in YEARS[1:]]
    )
    rng.shuffle(keys)
    return [
        {
            "registro_id": record_id,
            "ano": year,
            "co_escola": school,
            "no_escola": rng.choice(SCHOOL_NAMES),
            "co_municipio": (
                municipality_by_school.get(school, "3524902")
                if rng.random() < 0.85
                else rng.choice(MUNICIPALITY_CODES)
            ),
            "laboratorio_ciencias": "1" if year == 2020 else rng.choice(FLAG_VALUES),
            "biblioteca": rng.choice(FLAG_VALUES),
            "internet": rng.choice(FLAG_VALUES),
            "qt_matriculas": rng.choice(AGES),
            "tp_dependencia": rng.choice(["2", "2", "3", "4", "1", " 2", None]),
            "nu_latitude": rng.choice(
                ["-23.5", "90", " -90 ", "90.01", "NaN", None, "1e1"]
            ),
            "nu_longitude": rng.choice(["-46.6", "180", "-180.5", "0", "sem dado"]),
            "recebido_em": _generate_arrival_time(rng, year),
        }
        for record_id, (year, school) in enumerate(keys)
    ]


def _generate_exam_rows(rng: random.Random, census_rows: list[dict]) -> list[dict]:
    def generate_score() -> str | None:
        typical_scores = [f"{rng.gauss(520, 110):.1f}"]
        return rng.choice(
            rng.choices(
                [MALFORMED_SCORES, EDGE_SCORES, typical_scores], weights=[1, 1, 6]
            )[0]
        )

    eligible_schools = [
        row for row in census_rows if row["ano"] != 2026 and row["co_escola"] != "3513"
    ]
    rows = []
    for i in range(1200):
        school = rng.choice(eligible_schools[: rng.choice([12, len(eligible_schools)])])
        year = school["ano"] if i % 25 else YEARS[0]
        rows.append(
            {
                "nu_inscricao": (
                    rng.choice([None, "", " 5"]) if i % 60 == 0 else str(i % 1190)
                ),
                "ano": year,
                "co_municipio_prova": (
                    school["co_municipio"]
                    if rng.random() < 0.9
                    else rng.choice(MUNICIPALITY_CODES)
                ),
                "no_municipio_prova": rng.choice(SCHOOL_NAMES),
                "tp_sexo": rng.choice(["1", "2", "M", "", None]),
                "nu_idade": rng.choice(AGES),
                **{
                    name: None if i % 11 == 0 else generate_score()
                    for name in RAW_SCORES
                },
                "tp_st_conclusao": rng.choice(["1", "4", "x", None]),
                "co_escola": (
                    school["co_escola"]
                    if rng.random() < 0.9
                    else rng.choice([None, "unknown"])
                ),
                "socio_renda": rng.choice(
                    [*map(str, range(18)), " 8 ", "-1", "NS", None]
                ),
                "socio_escolaridade": rng.choice([*map(str, range(10)), "4.0", None]),
                "recebido_em": _generate_arrival_time(rng, year),
            }
        )
    duplicates = (
        rng.sample(rows, 8) + [next(row for row in rows if row["ano"] == 2024)] * 30
    )
    revisions = [
        {
            **row,
            "nu_nota_mt": generate_score(),
            "recebido_em": _generate_arrival_time(rng, row["ano"]),
        }
        for row in rng.sample(rows, 10)
    ]
    rows += (
        duplicates
        + revisions
        + [{**rows[1], "co_escola": None}, {**rows[1], "co_municipio_prova": "É"}]
    )
    rng.shuffle(rows)
    return rows


def _generate_lineage_rows(rng: random.Random) -> list[dict]:
    datasets = [f"d{n}" for n in range(12)] + ["D0", "é", ""]

    def build_event(dataset: str, sources: list | None, status: str) -> dict:
        return {
            "execucao_id": rng.randrange(9),
            "dataset": dataset,
            "etapa": "step",
            "origens": sources,
            "versao": rng.choice(["v1", "v2", None]),
            "status": status,
            "metricas": rng.choice(
                [None, {}, *[{"linhas_gravadas": rng.randrange(99)}] * 4]
            ),
            "registrado_em": utc(2026, 1, 1) + timedelta(hours=rng.randrange(6)),
        }

    chain_events = [
        build_event(f"c{n + 1}", [f"c{n}", "lookup"], "ok") for n in range(19)
    ] + [build_event("c0", ["c19"], "erro")]
    random_events = [
        build_event(
            rng.choice(datasets),
            rng.choice(
                [
                    None,
                    [],
                    [None],
                    [rng.choice(datasets)] * 2,
                    [rng.choice(datasets), "lookup", None],
                ]
            ),
            rng.choice(["ok", "ok", "ok", "erro", "OK"]),
        )
        for _ in range(50)
    ]
    rows = [
        {"evento_id": event_id, **row}
        for event_id, row in enumerate(rng.sample(chain_events + random_events, 70))
    ]
    return rows + rng.sample(rows, 15)


def _generate_access_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (
            event_id,
            rng.choice([*range(7), None]),
            rng.choice(["mapa", "Mapa", "mapa ", "", None]),
            rng.choice(["ver", "exportar_csv", "exportar_pdf", "EXPORTAR_CSV"]),
            rng.choice(["DE-01", "DE-02", "de-01", None]),
            utc(2026, 2, 1)
            + timedelta(
                microseconds=rng.choice([-1, 0, 36 * 10**8 - 1, 36 * 10**8, 10**13])
            ),
            utc(2026, 6, 1),
        )
        for event_id in range(150)
    ]
    return rng.sample(rows + rng.sample(rows, 40) + rows[:1] * 60, 250)


def _generate_view_rows(rng: random.Random) -> list[tuple]:
    def choose_or_none(*values):
        return rng.choice(values) if rng.random() < 0.3 else None

    return [
        (
            view_id,
            1,
            rng.choice(
                [
                    None,
                    [],
                    [None],
                    [2023],
                    [2024, 2024, None],
                    [2020, 2025, 1999],
                    [2022],
                ]
            ),
            choose_or_none("Estadual", "PRIVADA", "municipal", "Federal", ""),
            choose_or_none("DE-01", "DE-02", "de-01"),
            choose_or_none(*MUNICIPALITY_CODES),
            choose_or_none("<=17", "18-19", "20-24", ">=25", "17"),
            choose_or_none(0.0, 0.25, 0.5, 0.9),
            choose_or_none(0.25, 0.5, 1.0),
            rng.choice(
                [
                    None,
                    [],
                    *(
                        rng.choices(
                            [*SCHOOL_CODES[:4], *SCHOOL_CODES[-5:], None, "unknown"],
                            k=k,
                        )
                        for k in range(1, 7)
                    ),
                ]
            ),
            utc(2026, 1, 1),
        )
        for view_id in range(150)
    ]


def build_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, method)
    return buffer.getvalue()


def build_edge_case_files() -> list[dict]:
    exam_csv = (
        b"NU_INSCRICAO,CO_MUNICIPIO_PROVA,CO_ESCOLA,NU_NOTA_MT,NU_IDADE\n"
        b"001,01,E1,500,17\n002,01,E1, 6e2 ,18\n003,01,,NaN,\n"
    )
    census_csv = b"CO_ENTIDADE,CO_MUNICIPIO,INTERNET\nE1,01,SIM\nE2,01,Sim\n"
    malformed_csv = (
        b'\xef\xbb\xbf"CO_MUNICIPIO",CO_MUNICIPIO_INSCRICAO,NU_NOTA_MT,NU_NOTA_MT,,big,co_escola,CO_ESCOLA\r\n'
        b'9,01,"512,3",1,x,3000000000,x,"E ""1"", a"\r\n\r\n9,01\r\n9,,7\r\n9,"",7\n,,,\n'
        b"9,01,0400,2,x,99999999999999999999,x,E1,surplus\n9,01,1e3,3,x,1,x,E\xff\rx\n9,01,5,4,x,1,x,E1"
    )
    latin1_csv = (
        "CO_ESCOLA;COD_MUNICIPIO;NO_ESCOLA;BIBLIOTECA;Código Município;codigo_municipio;(º)\n"
        "E1;01;São, José;S\n;01;x;1\n;01;y\nE3;;z\n"
    )
    no_school_csv = b"CO_MUNICIPIO,NU_NOTA_MT,TP_SEXO\n01,100,M\n01,,F\n02,300,\n"
    uncompressed_zip = build_archive(
        ("a.csv", exam_csv), ("b.csv", exam_csv), method=zipfile.ZIP_STORED
    )
    deliveries = [
        [("exame", "plain.csv", exam_csv), ("censo", "plain.csv", census_csv)],
        [
            ("exame", "messy name é%20#?.txt", malformed_csv),
            ("outro", "latin.csv", latin1_csv.encode("latin-1")),
        ],
        [
            (
                "exame",
                "mixed.ZIP",
                build_archive(
                    ("LEIAME.txt", b"x"),
                    ("d/A.CSV", exam_csv),
                    ("d/b.csv", no_school_csv),
                ),
            ),
            ("exame", "_again.csv", exam_csv),
            ("censo", "packed.zip", build_archive(("escolas.csv", census_csv))),
        ],
        [
            ("exame", "cut.zip", uncompressed_zip[:-30]),
            ("censo", "plain.csv", census_csv),
        ],
        [
            (
                "exame",
                "bad_crc.zip",
                uncompressed_zip[::-1].replace(b"NaN", b"NbN", 1)[::-1],
            ),
            ("censo", "plain.csv", census_csv),
        ],
        [("exame", "empty.csv", b""), ("censo", "plain.csv", census_csv)],
        [("exame", "null.csv", None), ("censo", "plain.csv", census_csv)],
        [
            ("exame", "header_only.csv", exam_csv.partition(b"\n")[0]),
            ("censo", "plain.csv", census_csv),
        ],
        [
            ("exame", "plain.csv", exam_csv),
            ("censo", "repeat.csv", census_csv + b"E1,,0\n"),
        ],
        [
            ("exame", "no_place.csv", b"CO_ESCOLA\nE1\n"),
            ("censo", "no_school.csv", b"CO_MUNICIPIO\n01\n"),
        ],
        [
            ("exame", "no_csv.zip", build_archive(("LEIAME.txt", b"x"))),
            ("censo", "blank_first.csv", b"\n\r\n" + census_csv),
        ],
        [
            ("exame", "hollow.zip", build_archive(("a.csv", b""), ("b.csv", exam_csv))),
            ("censo", "plain.csv", census_csv),
        ],
        [("exame", "altered.csv", exam_csv), ("censo", "unlisted.csv", census_csv)],
    ]
    return [
        {
            "caminho": f"{dataset}/r{delivery_id}/{name}",
            "remessa_id": delivery_id,
            "conjunto": dataset,
            "ano": 2023 + delivery_id % 2,
            "separador": (
                ";" if name == "latin.csv" else [",", None, "|"][delivery_id % 3]
            ),
            "codificacao": (
                "ISO-8859-1"
                if name == "latin.csv"
                else [None, "UTF-8"][delivery_id % 2]
            ),
            "conteudo": content,
            "recebido_em": utc(2024 + delivery_id % 3, 1, 1),
        }
        for delivery_id, files in enumerate(deliveries)
        for dataset, name, content in files
    ]


def build_edge_case_manifest(files: list[dict]) -> list[tuple]:
    digests = [
        ("never/landed.csv", "00"),
        (files[0]["caminho"], None),
        (files[1]["caminho"], "ff"),
    ]
    for file in files:
        digest = (
            None
            if file["conteudo"] is None
            else hashlib.sha256(file["conteudo"]).hexdigest()
        )
        if "altered" in file["caminho"]:
            digests.append((file["caminho"], f"{digest} "))
        elif "unlisted" not in file["caminho"]:
            digests += [(file["caminho"], digest and digest.upper())] * (
                1 + file["remessa_id"] % 2
            )
    return [(path, digest, utc(2024, 1, 1)) for path, digest in digests]
