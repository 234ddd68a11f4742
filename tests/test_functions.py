"""Tests for column expressions against pure-Python reference implementations."""

import csv
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from boletim.functions.features import (
    age_band,
    bucket,
    network_label,
    overall_score,
    socio_bucket,
    socio_index,
)
from boletim.functions.hashing import fingerprint, pseudonym
from boletim.functions.parsing import (
    parse_finite_double,
    parse_integer,
    split_fields,
    parse_yes_flag,
)
from boletim.functions.utc import utc_date, utc_hour, utc_year
from tests import plain_files
from tests.awkward import AGES, EDGE_SCORES, MALFORMED_SCORES
from tests.support import create_df, collect_records, collect_sorted_tuples, utc


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_df(spark, f"n int, x {data_type}", list(enumerate(values)))
    return [
        result
        for _, result in collect_sorted_tuples(
            df.select("n", expression.alias("result"))
        )
    ]


def generate_random_strings(
    alphabet: str, count: int = 3000, max_length: int = 8
) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_are_parsed_strictly(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    texts = [
        *MALFORMED_SCORES,
        *EDGE_SCORES,
        *AGES,
        "-2147483648",
        "٣",
        "9" * 400,
        *generate_random_strings("0123456789.+-eE d"),
    ]
    assert evaluate(spark, parse_finite_double("x"), texts) == [
        plain_files.number(text) for text in texts
    ]
    assert evaluate(spark, parse_integer("x"), texts) == [
        plain_files.whole(text) for text in texts
    ]


def test_parse_yes_flag_requires_exact_match(spark):
    yes_values = ["1", "SIM", "S", "True", "true"]
    no_values = ["Sim", "TRUE", " 1", "0", "", None]
    assert evaluate(spark, parse_yes_flag("x"), yes_values + no_values) == [1] * len(
        yes_values
    ) + [0] * len(no_values)
    assert evaluate(spark, parse_yes_flag("x"), [1, 0, None], "int") == [1, 0, 0]


@pytest.mark.parametrize("separator", [",", ";"])
def test_split_fields_matches_csv_module(spark, separator):
    lines = [*generate_random_strings('a ",;'), '"' + 'long ""text"" ' * 20_000 + '"']
    csv.field_size_limit(10**6)
    expected = [next(csv.reader([line], delimiter=separator)) for line in lines]
    assert evaluate(spark, split_fields("x", F.lit(separator)), lines) == expected


def test_pseudonym_is_salted_sha256(spark):
    expected = [hashlib.sha256("sãl 001".encode()).hexdigest(), None]
    assert evaluate(spark, pseudonym("x", "sãl"), [" 001", None]) == expected
    with pytest.raises(ValueError, match="salt"):
        pseudonym("x", "")


def test_fingerprint_distinguishes_null_positions_and_microseconds(spark):
    timestamp = utc(2024, 1, 1)
    rows = [
        ("a", None, timestamp),
        (None, "a", timestamp),
        ("a", "", timestamp),
        ("a", None, timestamp.replace(microsecond=1)),
    ]
    df = create_df(spark, "a string, b string, t timestamp", rows * 2)
    assert df.select(fingerprint(df, df.columns, "pepper")).distinct().count() == len(
        rows
    )


def test_band_and_bucket_boundaries(spark):
    bands = evaluate(spark, age_band("x"), [-1, 17, 18, 19, 20, 24, 25, None], "int")
    assert bands == ["<=17", "<=17", "18-19", "18-19", "20-24", "20-24", ">=25", None]
    indexes = [0, 0.19, 0.2, 0.6, 1, 1.1, None]
    assert evaluate(spark, socio_bucket("x"), indexes, "double") == [
        1,
        1,
        2,
        4,
        5,
        None,
        None,
    ]
    assert evaluate(
        spark, bucket("x", 0, 1000, 20), [-0.1, 49.9, 50, 950, 1000], "double"
    ) == [None, 1, 2, 20, 20]
    assert evaluate(spark, network_label("x"), ["2", "4", "02", None]) == [
        "Estadual",
        "Privada",
        None,
        None,
    ]


def test_indexes_average_only_valid_non_null_values(spark):
    df = create_df(spark, "a int, b int", [(16, 4), (8, 9), (17, None)])
    index = socio_index({"a": (0, 16), "b": (0, 8)})
    assert collect_sorted_tuples(df.select("a", index, overall_score(["b"]))) == [
        (8, 0.5, 9.0),
        (16, 0.75, 4.0),
        (17, None, None),
    ]


def test_utc_date_parts_ignore_session_time_zone(spark):
    df = create_df(spark, "t timestamp", [(utc(2025, 1, 1, 0, 59, 59),)])
    row = collect_records(
        df.select(
            utc_date("t").alias("day"),
            utc_year("t").alias("year"),
            utc_hour("t").alias("hour"),
        )
    )[0]
    assert row == {"day": utc(2025, 1, 1).date(), "year": 2025, "hour": utc(2025, 1, 1)}
