"""Data skew: results stay correct, and a hot key's rows are distributed across tasks."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boletim.layout import SCORES
from boletim.operators.distributions import exact_quantiles, school_boxplot
from boletim.operators.lineage import failure_impact, find_upstream_datasets
from boletim.operators.privacy import (
    sample_candidates_from_rows,
    aggregate_by_candidate,
    sample_candidates,
)
from boletim.operators.skew import (
    chunked_broadcast_join,
    many_to_many_join,
    lookup_join,
    with_running_aggregates,
    salted_join,
    top_k_per_group,
)
from boletim.queries import dashboard, governance, indicators, marts
from boletim.queries.sql import statement_for
from boletim.sources.inputs import Inputs
from boletim.sources.tables import write_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    collect_sorted_tuples,
)

ROWS = 6_000


@pytest.fixture
def shuffled(settings):
    """Disable auto-broadcast and partition coalescing to get the plans used for large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )


def capture_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_task_rows(df, predicate: str) -> int:
    task_counts = (
        df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count_if(F.expr(predicate)).alias("n"))
    )
    return task_counts.agg(F.max("n")).first()[0]


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_salted_semi_and_anti_joins_match_regular_join(spark, shuffled, skewed, how):
    lookup = create_df(spark, "key bigint", [(0,), (0,), (None,), (4,), (-1,)])
    filtered = salted_join(skewed, lookup, ["key"], how, rows_per_task=100)
    assert collect_sorted_tuples(filtered) == collect_sorted_tuples(
        skewed.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_regular_join_and_distributes_hot_keys(
    spark, shuffled, skewed, how
):
    lookup = create_df(
        spark,
        "key bigint, label string",
        [(0, "hot"), (0, "twice"), (None, "never"), (4, "cold"), (-1, "unused")],
    )
    joined = salted_join(skewed, lookup, ["key"], how, rows_per_task=100)
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        skewed.join(lookup, "key", how)
    )
    assert get_max_task_rows(joined, "label = 'hot'") < ROWS / 6
    assert get_max_task_rows(joined, "key IS NULL") < ROWS / 6


def test_lookup_join_broadcasts_only_below_size_limit(spark, shuffled, skewed, capsys):
    lookup = spark.range(500).selectExpr("id AS key", "repeat('x', 100) AS label")
    broadcast_df, sort_merge_df = (
        lookup_join(skewed, lookup, ["key"], max_bytes=limit)
        for limit in (10**6, 10**4)
    )
    assert "SortMergeJoin" not in capture_plan(broadcast_df, capsys)
    assert "SortMergeJoin" in capture_plan(sort_merge_df, capsys)
    assert collect_sorted_tuples(broadcast_df) == collect_sorted_tuples(sort_merge_df)


def test_top_k_applies_limit_before_shuffle(skewed, capsys):
    plan = capture_plan(
        top_k_per_group(skewed.withColumn("x", F.hash("key")), ["key"], ["x"], 3),
        capsys,
    )
    assert "row_number(), 3, Partial" in plan


def test_sampling_applies_limit_before_shuffle_and_counts_all_duplicates(
    spark, skewed, capsys
):
    scores = {name: F.col("key") for name in SCORES}
    df = skewed.withColumns(
        {
            "ano": F.col("key") % 3,
            "aluno_anon_id": F.col("key").cast("string"),
            **scores,
        }
    )
    sample = sample_candidates_from_rows(df, ["ano"], 3)
    assert re.search(r"dense_rank\(.*\), 3, Partial", capture_plan(sample, capsys))
    assert collect_sorted_tuples(sample) == collect_sorted_tuples(
        sample_candidates(aggregate_by_candidate(df, ["ano"]), ["ano"], 3)
    )
    assert (0, "0", ROWS // 3 + 4) in collect_sorted_tuples(
        sample, "ano", "aluno_anon_id", "n_rows"
    )


@pytest.mark.parametrize("chunks", [1, 7, 40])
def test_running_aggregates_match_window_functions(spark, chunks):
    rng = random.Random(chunks)
    rows = [
        (
            rng.choice(["hot", "hot", None, str(n % 20)]),
            n,
            rng.randrange(9),
            rng.choice([n, *[None] * 30]),
        )
        for n in range(400)
    ]
    df = create_df(spark, "key string, n int, x int, rare int", rows)
    window = Window.partitionBy("key").orderBy(F.desc("n"))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumns(
        {
            "sum": F.sum("x").over(window),
            "last": F.last("rare", True).over(preceding_window),
        }
    )
    actual = with_running_aggregates(
        df, ["key"], [F.desc("n")], {"sum": F.col("x")}, {"last": F.col("rare")}, chunks
    )
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


def test_quantiles_are_exact_when_group_spans_multiple_tasks(spark):
    rng = random.Random(3)
    groups = {
        "hot": [rng.gauss(500, 100) for _ in range(2001)],
        "ties": [1.0] * 50 + [2.0] * 50,
        "one": [7.0],
        "two": [1.0, 2.0],
    }
    df = create_df(
        spark,
        "key string, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    quantiles = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "odd": 0.333, "highest": 1.0}
    actual = exact_quantiles(
        df.groupBy("key", "value").agg(F.count("*").alias("n")),
        ["key"],
        quantiles,
        chunks=9,
    )
    expected = [
        {
            "key": key,
            "size": len(values),
            **{name: float(np.quantile(values, p)) for name, p in quantiles.items()},
        }
        for key, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_school_boxplot_matches_duckdb_when_large_schools_are_split(spark, awkward):
    inputs = Inputs(spark, awkward)
    expected = (
        connect_duckdb(awkward)
        .sql(statement_for(indicators.school_boxplot))
        .to_arrow_table()
    )
    sizes = expected["n_scored"].to_pylist()
    assert min(sizes) < 4 < max(sizes)
    assert_same_rows(
        school_boxplot(inputs.schools, inputs.candidates, small_group=4), expected
    )


def test_failure_impact_matches_duckdb_when_origins_are_split(spark, awkward):
    expected = (
        connect_duckdb(awkward)
        .sql(statement_for(governance.failure_impact))
        .to_arrow_table()
    )
    assert_same_rows(
        failure_impact(
            Inputs(spark, awkward).table("lineage_log"), stride=2, rows_per_task=1
        ),
        expected,
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    df = spark.range(0, 30_000, 1, 16).selectExpr(
        "2023 AS ano",
        "if(id % 3 = 0, 'hot', string(id % 20)) AS codigo_municipio",
        "md5(string(id)) AS x",
    )
    assert write_table(df, str(tmp_path)).read().count() == 30_000
    assert (
        len(list((tmp_path / "ano=2023" / "codigo_municipio=hot").glob("*.parquet")))
        > 3
    )


def test_school_mart_scans_exam_once_and_stays_in_jvm(spark, awkward, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = capture_plan(marts.school_mart(spark, awkward), capsys)
    assert plan.count("exam_raw.parquet") == 1
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoop", "nu_inscricao")
    )


def test_indicator_prunes_unused_columns(spark, awkward, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = capture_plan(indicators.upgrade_effect(spark, awkward), capsys)
    assert (
        "ReadSchema: struct<ano:int,co_municipio_prova:string,nu_nota_mt:string,co_escola:string>"
        in plan
    )


def test_many_to_many_join_splits_hot_key_by_output_row_count(spark):
    left, right = (
        spark.range(600).selectExpr("if(id < 300, 0, id) AS via", f"id AS {name}")
        for name in ("reader", "source")
    )
    task_counts = [
        n
        for _, n in collect_sorted_tuples(
            many_to_many_join(left, right, "via", 3_000)
            .groupBy(F.spark_partition_id())
            .count()
        )
    ]
    assert sum(task_counts) == 300 * 300 + 300 and max(task_counts) < 15_000


def test_upstream_datasets_match_duckdb_when_hot_keys_are_split(spark, awkward):
    expected = (
        connect_duckdb(awkward)
        .sql(statement_for(governance.upstream_datasets))
        .to_arrow_table()
    )
    assert_same_rows(
        find_upstream_datasets(
            Inputs(spark, awkward).table("lineage_log"), rows_per_task=3
        ),
        expected,
    )


def test_chunked_broadcast_join_selects_rows_without_shuffle(spark, shuffled, capsys):
    chunks = list(
        chunked_broadcast_join(
            spark.range(100), spark.range(0, 100, 2), max_bytes=1_000
        )
    )
    assert len(chunks) == 3 and sorted(
        row for chunk in chunks for row in collect_sorted_tuples(chunk)
    ) == [(n,) for n in range(0, 100, 2)]
    assert "Exchange hashpartitioning" not in capture_plan(chunks[0], capsys)


def test_view_totals_do_not_shuffle_by_school(spark, awkward, shuffled, capsys):
    exchanges = re.findall(
        r"Exchange hashpartitioning.*",
        capture_plan(dashboard.view_totals(spark, awkward), capsys),
    )
    assert exchanges and not any("co_escola" in exchange for exchange in exchanges)
