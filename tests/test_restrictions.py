"""Tests for the candidate table registry and external data releases. Salts and registration numbers are synthetic."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from boletim.cli import main
from boletim.layout import EXAM_RAW_DDL
from boletim.operators import privacy
from boletim.sources.origins import tag_dataset
from boletim.workspace import stage, generate_unique_name
from tests.support import create_df, collect_sorted_tuples
from tests.test_publishing import SALT, build_candidate


def exam(spark, *rows: dict):
    return create_df(spark, EXAM_RAW_DDL, rows)


def create_requests_df(spark, *candidate_ids: int):
    return tag_dataset(
        create_df(
            spark,
            "nu_inscricao string",
            [(f" person-{candidate_id} ",) for candidate_id in candidate_ids],
        ),
        "requests",
    )


def test_erasure_list_too_large_to_broadcast_filters_same_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(privacy, "fits_broadcast", lambda df: False)
    candidates = privacy.anonymize(
        exam(spark, *(build_candidate(n, 2024, str(n)) for n in (1, 1, 2, None))), SALT
    )
    erasure_list = privacy.erasure_pseudonyms(create_requests_df(spark, 1, 3), SALT)
    assert collect_sorted_tuples(
        privacy.filter_by_pseudonyms(candidates, erasure_list)
    ) == collect_sorted_tuples(candidates.filter("nu_nota_mt = '1'"))
    assert collect_sorted_tuples(
        privacy.exclude_pseudonyms(candidates, erasure_list)
    ) == collect_sorted_tuples(candidates.filter("nu_nota_mt != '1'"))


@pytest.mark.parametrize("is_short", [True, False])
def test_erasure_scans_inputs_once_and_avoids_null_key_skew(
    spark, settings, monkeypatch, is_short
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(privacy, "fits_broadcast", lambda df: is_short)
    candidates = spark.range(0, 1600, 1, 16).selectExpr(
        "if(id % 2 = 0, NULL, string(id % 4)) AS aluno_anon_id"
    )
    retained_df = privacy.exclude_pseudonyms(
        candidates, create_df(spark, "aluno_anon_id string", [("1",), ("1",), (None,)])
    )
    assert collect_sorted_tuples(retained_df.groupBy("aluno_anon_id").count()) == [
        (None, 800),
        ("3", 400),
    ]
    nulls_per_partition = Counter(
        partition_id
        for pseudonym, partition_id in retained_df.select(
            "*", F.spark_partition_id()
        ).collect()
        if pseudonym is None
    )
    assert max(nulls_per_partition.values()) < 400
    assert retained_df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_generalization_matches_reference_with_nulls_duplicates_and_initial_levels(
    spark,
):
    rng, min_group_size = random.Random(0), 3
    column_values = (
        [None, *"pqrstu"],
        [None, *range(40)],
        [None, "a"],
        [None, "", "b"],
        [None, "c"],
        [0] * 12 + [1, 2, 3],
    )
    rows = [
        tuple(rng.choice(options) for options in column_values) for _ in range(1200)
    ]
    expected, pending_rows = Counter(), rows
    for level in range(4):
        groups, deferred_rows = defaultdict(list), []
        for row in pending_rows:
            (groups[row[1 : 5 - level]] if row[5] <= level else deferred_rows).append(
                row
            )
        for quasi_identifiers, members in groups.items():
            if len({row[0] for row in members} - {None}) >= min_group_size:
                expected.update(
                    (row[0], *quasi_identifiers, *[None] * level, level)
                    for row in members
                )
            else:
                deferred_rows += members
        pending_rows = deferred_rows
    assert pending_rows and {row[5] for row in expected} == {0, 1, 2, 3}
    df = create_df(
        spark,
        "aluno_anon_id string, ano int, town string, school string, age string, level int",
        rows,
    )
    assert (
        Counter(
            collect_sorted_tuples(
                privacy.generalize(df, ["town", "school", "age"], min_group_size)
            )
        )
        == expected
    )
