"""Single-machine reference implementations of raw file processing, used to verify the Spark jobs."""

import csv
import hashlib
import io
import math
import re
import unicodedata
import zipfile
from collections import Counter, defaultdict
from dataclasses import dataclass
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq

SUBJECTS = ("mt", "cn", "ch", "lc", "redacao")
FLAG_COLUMNS = {
    "has_lab": "LABORATORIO_CIENCIAS",
    "has_library": "BIBLIOTECA",
    "has_internet": "INTERNET",
}


def load(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def number(text: str | None) -> float | None:
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def whole(text: str | None, bits: int = 32) -> int | None:
    if text is None or not re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def mean(values) -> float | None:
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


@dataclass
class ParsedCsv:
    file: dict
    member: str | None
    size: int
    header: list[str]
    lines: list[list[str]]

    def first_of(self, *names: str) -> str | None:
        return next((name for name in names if name in self.header), None)

    def value(self, line: list[str], name: str | None) -> str | None:
        index = self.header.index(name) if name in self.header else len(line)
        return line[index] or None if index < len(line) else None

    @property
    def is_exam(self) -> bool:
        return self.file["conjunto"] == "exame"

    @property
    def municipality(self) -> str | None:
        if self.is_exam:
            return self.first_of(
                "CO_MUNICIPIO_INSCRICAO", "CO_MUNICIPIO_PROVA", "CO_MUNICIPIO"
            )
        return self.first_of("CO_MUNICIPIO", "CO_MUNICIPIO_ESCOLA", "COD_MUNICIPIO")

    @property
    def school(self) -> str | None:
        return (
            self.first_of("CO_ESCOLA")
            if self.is_exam
            else self.first_of("CO_ESCOLA", "CO_ENTIDADE")
        )

    @property
    def usable(self) -> bool:
        return bool(self.municipality and (self.is_exam or self.school))


def split_line(line: str, separator: str) -> list[str]:
    """Split a CSV line, temporarily masking bare carriage returns because the ``csv`` module rejects them."""
    fields = next(csv.reader([line.replace("\r", "")], delimiter=separator))
    return [field.replace("", "\r") for field in fields]


def parse_csvs(file: dict) -> list[ParsedCsv] | None:
    """Parse a CSV file or the CSV members of a ZIP archive. Return ``None`` if the file is unreadable."""
    if not file["conteudo"]:
        return None
    members = [(None, file["conteudo"])]
    if file["caminho"].lower().endswith(".zip"):
        try:
            archive = zipfile.ZipFile(io.BytesIO(file["conteudo"]))
            members = [
                (name, archive.read(name))
                for name in archive.namelist()
                if name.lower().endswith(".csv")
            ]
        except zipfile.BadZipFile:
            return None
    parsed_csvs = []
    for member, content in members:
        text = content.decode(
            "latin-1" if file["codificacao"] == "ISO-8859-1" else "utf-8-sig", "replace"
        )
        separator = ";" if file["separador"] == ";" else ","
        rows = [split_line(line, separator) for line in re.split("\r?\n", text) if line]
        parsed_csvs.append(
            ParsedCsv(file, member, len(content), rows[0] if rows else [], rows[1:])
        )
    return parsed_csvs


def parse_all_csvs(files: list[dict]) -> list[ParsedCsv]:
    return [parsed_csv for file in files for parsed_csv in parse_csvs(file) or []]


def scan(files: list[dict]) -> list[dict]:
    columns = ("caminho", "member", "readable", "n_bytes", "n_columns", "n_records")
    rows = [
        (file["caminho"], None, False, None, None, None)
        for file in files
        if parse_csvs(file) is None
    ]
    rows += [
        (c.file["caminho"], c.member, True, c.size, len(c.header), len(c.lines))
        for c in parse_all_csvs(files)
    ]
    return [dict(zip(columns, row)) for row in rows]


def reference_ingestion_results(files: list[dict]) -> list[dict]:
    return [
        {
            **{name: file[name] for name in ("caminho", "conjunto", "ano")},
            "status": "rejected" if parse_csvs(file) is None else "staged",
            "n_records": sum(
                len(parsed_csv.lines) for parsed_csv in parse_csvs(file) or []
            ),
        }
        for file in files
    ]


def _parse_exam_row(c: ParsedCsv, line: list[str]) -> dict:
    return {
        "caminho": c.file["caminho"],
        "ano": c.file["ano"],
        "codigo_municipio_inscricao": c.value(line, c.municipality),
        **{
            name: c.value(line, name.upper())
            for name in ("nu_inscricao", "co_escola", "tp_sexo", "nu_idade")
        },
        **{
            f"nota_{subject}": number(c.value(line, f"NU_NOTA_{subject.upper()}"))
            for subject in SUBJECTS
        },
    }


def _parse_census_row(c: ParsedCsv, line: list[str]) -> dict:
    truthy = ("1", "SIM", "S", "True", "true")
    flags = {
        flag: int(c.value(line, name) in truthy) if name in c.header else None
        for flag, name in FLAG_COLUMNS.items()
    }
    return {
        "caminho": c.file["caminho"],
        "ano": c.file["ano"],
        "co_escola": c.value(line, c.school),
        "codigo_municipio": c.value(line, c.municipality),
        **{
            name: c.value(line, name.upper())
            for name in ("no_escola", "tp_dependencia")
        },
        **flags,
        "infra_index": sum(filter(None, flags.values())),
    }


def _get_lines_with_municipality(
    files: list[dict], exam: bool
) -> list[tuple[ParsedCsv, list[str]]]:
    valid_csvs = [c for c in parse_all_csvs(files) if c.usable and c.is_exam == exam]
    return [
        (c, line)
        for c in valid_csvs
        for line in c.lines
        if c.value(line, c.municipality)
    ]


def exam_rows(files: list[dict]) -> list[dict]:
    return [
        _parse_exam_row(c, line)
        for c, line in _get_lines_with_municipality(files, exam=True)
    ]


def census_rows(files: list[dict]) -> list[dict]:
    return [
        _parse_census_row(c, line)
        for c, line in _get_lines_with_municipality(files, exam=False)
    ]


def reference_mart(files: list[dict]) -> list[dict]:
    exams_by_key = defaultdict(list)
    for c, line in _get_lines_with_municipality(files, exam=True):
        exams_by_key[
            c.file["remessa_id"], c.file["ano"], c.value(line, c.municipality)
        ].append((c, _parse_exam_row(c, line)))
    rows = []
    for c, line in _get_lines_with_municipality(files, exam=False):
        school = _parse_census_row(c, line)
        matched_exams = [
            row
            for source, row in exams_by_key[
                c.file["remessa_id"], school["ano"], school["codigo_municipio"]
            ]
            if source.school is None
            or school["co_escola"] is not None
            and row["co_escola"] == school["co_escola"]
        ]
        rows.append(
            {
                "remessa_id": c.file["remessa_id"],
                **{
                    name: school[name]
                    for name in (
                        "co_escola",
                        "codigo_municipio",
                        "ano",
                        *FLAG_COLUMNS,
                        "infra_index",
                    )
                },
                **{
                    f"avg_{subject}": mean(
                        row[f"nota_{subject}"] for row in matched_exams
                    )
                    for subject in SUBJECTS
                },
                "count_inscritos": len(matched_exams) or None,
            }
        )
    return rows


def _get_accepted_records(files: list[dict], manifest: list[dict]) -> tuple[dict, dict]:
    """Group accepted census and exam records by school, municipality and year, using each path's last valid version."""
    manifest_entries = {
        (row["caminho"], (row["sha256"] or "").lower()) for row in manifest
    }
    latest_by_path = {
        file["caminho"]: file
        for file in files
        if parse_csvs(file) is not None
        and (file["caminho"], hashlib.sha256(file["conteudo"]).hexdigest())
        in manifest_entries
    }
    schools = defaultdict(list)
    candidates = defaultdict(list)
    for file in {
        (file["conteudo"], file["conjunto"], file["ano"]): file
        for file in latest_by_path.values()
    }.values():
        parse_attempts = [
            parse_csvs({**file, "codificacao": "UTF-8", "separador": separator})
            for separator in ",;"
        ]
        for c in (
            semicolon_csv if ";" in "".join(comma_csv.header) else comma_csv
            for comma_csv, semicolon_csv in zip(*parse_attempts)
        ):
            for line in c.lines:
                key = (
                    c.value(line, c.school),
                    c.value(line, c.municipality),
                    file["ano"],
                )
                (candidates if c.is_exam else schools)[key].append(
                    (_parse_exam_row if c.is_exam else _parse_census_row)(c, line)
                )
    return schools, candidates


def reference_unit_validation(
    runs: list[list[dict]], manifest: list[dict]
) -> list[dict]:
    """Return the validation status and resulting warehouse counts for each run, year and municipality."""
    rows, warehouse = [], {}
    for run, files in enumerate(runs, start=1):
        units = defaultdict(lambda: ([], []))
        for dataset_index, by_school in enumerate(
            _get_accepted_records(files, manifest)
        ):
            for (_, municipality, year), school_records in by_school.items():
                if municipality is not None:
                    units[year, municipality][dataset_index].extend(school_records)
        for unit, (census, exam) in units.items():
            registration_ids = [
                row["nu_inscricao"] for row in exam if row["nu_inscricao"] is not None
            ]
            failures = {
                "counts": not (exam and census),
                "nulls": 5 * sum(row["nota_mt"] is None for row in exam)
                > 2 * len(exam),
                "duplicates": 20 * (len(registration_ids) - len(set(registration_ids)))
                > len(exam),
            }
            status = next(
                (check for check, failed in failures.items() if failed), "published"
            )
            if status == "published":
                school_codes = {row["co_escola"] for row in census} - {None}
                warehouse[unit] = len(school_codes), sum(
                    row["co_escola"] in school_codes for row in exam
                )
            rows.append(
                (
                    run,
                    *unit,
                    status,
                    len(exam),
                    len(census),
                    *warehouse.get(unit, (0, 0)),
                )
            )
    columns = (
        "run",
        "ano",
        "codigo_municipio",
        "status",
        "exam_rows",
        "census_rows",
        "n_schools",
        "n_candidates",
    )
    return [dict(zip(columns, row)) for row in rows]


def reference_landing_mart(files: list[dict], manifest: list[dict]) -> list[dict]:
    schools, candidates = _get_accepted_records(files, manifest)
    rows = []
    for key, versions in schools.items():
        flags = {
            flag: max(
                (row[flag] for row in versions if row[flag] is not None), default=None
            )
            for flag in FLAG_COLUMNS
        }
        means = {
            f"avg_{subject}": mean(row[f"nota_{subject}"] for row in candidates[key])
            for subject in SUBJECTS
        }
        counts = {
            "count_inscritos": len(candidates[key]) or None,
            "infra_index": list(flags.values()).count(1),
        }
        if None not in key:
            rows.append(
                {
                    **dict(zip(("co_escola", "codigo_municipio", "ano"), key)),
                    **flags,
                    **means,
                    **counts,
                }
            )
    return rows


def reference_outcomes(files: list[dict], manifest: list[dict]) -> list[dict]:
    manifest_entries = {
        (row["caminho"], row["sha256"].lower()) for row in manifest if row["sha256"]
    }
    deliveries = defaultdict(list)
    for file in files:
        deliveries[file["remessa_id"]].append(file)
    rows = []
    for delivery_id, delivery_files in deliveries.items():
        parsed_csvs = parse_all_csvs(delivery_files)
        counts = [
            sum(len(c.lines) for c in parsed_csvs if c.is_exam == exam)
            for exam in (True, False)
        ]
        school_counts = Counter(
            c.value(line, c.school)
            for c in parsed_csvs
            if not c.is_exam
            for line in c.lines
        )
        if not all(
            f["conteudo"] is not None
            and (f["caminho"], hashlib.sha256(f["conteudo"]).hexdigest())
            in manifest_entries
            for f in delivery_files
        ):
            status, counts = "checksum", [None, None]
        elif any(parse_csvs(file) is None for file in delivery_files) or not all(
            c.usable for c in parsed_csvs
        ):
            status, counts = "layout", [None, None]
        elif 0 in counts or any(
            code is not None and n > 1 for code, n in school_counts.items()
        ):
            status = "quality"
        else:
            status = "published"
        rows.append(
            dict(
                zip(
                    ("remessa_id", "status", "n_files", "exam_rows", "census_rows"),
                    (delivery_id, status, len(delivery_files), *counts),
                )
            )
        )
    return rows


def reference_inferred_types(files: list[dict]) -> list[dict]:
    values_by_column = defaultdict(list)
    for c in parse_all_csvs(files):
        for name in set(c.header) - {""}:
            values_by_column[c.file["caminho"], name] += filter(
                None, (c.value(line, name) for line in c.lines)
            )
    parsers = {"int": whole, "bigint": lambda text: whole(text, 64), "double": number}
    rows = []
    for (path, name), values in values_by_column.items():
        dtype = next(
            (
                dtype
                for dtype, parse in parsers.items()
                if values and all(parse(v) is not None for v in values)
            ),
            "string",
        )
        loses_zeros = dtype != "string" and any(
            re.match("0[0-9]", text.strip()) for text in values
        )
        rows.append(
            {
                "caminho": path,
                "column_name": name,
                "inferred_type": dtype,
                "n_values": len(values),
                "loses_zeros": loses_zeros,
            }
        )
    return rows


def clean_name(name: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name)
        if not unicodedata.combining(char)
    )
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_")


def reference_header_names(files: list[dict]) -> list[dict]:
    csv_counts, collisions = Counter(), Counter()
    for c in parse_all_csvs(files):
        clean_name_counts = Counter(map(clean_name, c.header))
        for name in set(c.header) - {""}:
            key = c.file["conjunto"], c.file["ano"], name, clean_name(name)
            csv_counts[key] += 1
            collisions[key] += clean_name_counts[clean_name(name)] > 1
    columns = ("conjunto", "ano", "raw_name", "clean_name", "n_csv", "n_collisions")
    return [
        dict(zip(columns, (*key, n, collisions[key]))) for key, n in csv_counts.items()
    ]
