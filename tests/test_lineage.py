"""Tests for lineage traversal on cases missing from the sample logs: long chains, cycles and empty graphs."""

from boletim.operators.lineage import failure_impact, find_upstream_datasets
from tests.support import create_df, collect_sorted_tuples, utc

LOG_DDL = "evento_id bigint, dataset string, origens array<string>, status string, registrado_em timestamp"


def create_lineage_log(spark, *events: tuple):
    """Create a lineage log from (dataset, upstream datasets, status) tuples in chronological order."""
    return create_df(
        spark, LOG_DDL, [(n, *event, utc(2026, 1, 1)) for n, event in enumerate(events)]
    )


def test_long_cycle_is_fully_traversed(spark):
    size = 19
    cycle = [(f"d{n:02}", [f"d{(n - 1) % size:02}"], "ok") for n in range(size)]
    log = create_lineage_log(spark, *cycle, ("d00", None, "erro"))
    assert collect_sorted_tuples(find_upstream_datasets(log)) == [
        (f"d{n:02}", f"d{m:02}", (n - m) % size, False)
        for n in range(size)
        for m in range(size)
        if n != m
    ]
    assert collect_sorted_tuples(failure_impact(log)) == [
        (f"d{n:02}", n, "d00") for n in range(size)
    ]


def test_log_without_edges_or_failures_returns_no_rows(spark):
    log = create_lineage_log(spark, ("alone", ["alone", None], "ok"))
    assert collect_sorted_tuples(find_upstream_datasets(log)) == []
    assert collect_sorted_tuples(failure_impact(log)) == []
