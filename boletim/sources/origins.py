"""Extract a DataFrame's sources from its logical plan, so lineage and caching need no declared dependencies."""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from boletim import filesystem

_DATASET_ALIAS_PREFIX = "dataset:"


def tag_dataset(df: DataFrame, name: str) -> DataFrame:
    """Tag ``df`` so that :func:`find_source_datasets` reports ``name`` for DataFrames derived from it."""
    return df.alias(_DATASET_ALIAS_PREFIX + name)


def find_source_datasets(df: DataFrame) -> list[str]:
    """Return the direct upstream datasets of ``df``: :func:`tag_dataset` names, catalog tables and directories."""
    sources = set()
    for node in _walk_plan(df._jdf.queryExecution().analyzed(), stop=_dataset_alias):
        if name := _dataset_alias(node):
            sources.add(name)
        elif table := _table_identifier(node):
            sources.add(table[1])
        elif (
            node.nodeName() == "LogicalRelation"
            and node.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            sources.update(
                _dataset_name_from_path(path.toString())
                for path in _seq_to_list(node.relation().location().rootPaths())
            )
    return sorted(sources)


def tables_read(df: DataFrame) -> set[tuple[str, str] | None]:
    """Return ``(database, table)`` for each table that ``df`` reads, including through views and subqueries.

    Sources that are not catalog tables are reported as ``None``.
    """
    nodes = _walk_plan(df._jdf.queryExecution().analyzed(), stop=lambda node: False)
    ignored_node_types = (
        "CTERelationRef",
        "LocalRelation",
        "OneRowRelation",
        "Range",
        "ResolvedInlineTable",
        "UnionLoopRef",
    )
    return {
        _table_identifier(node)
        for node in nodes
        if node.children().isEmpty() and node.nodeName() not in ignored_node_types
    }


def resolve_dataset_name(spark: SparkSession, path: str) -> str:
    """The name by which :func:`origins` knows a folder: ``exam_raw`` for ``exam_raw.parquet``, else its whole path."""
    return _dataset_name_from_path(filesystem.qualify_path(spark, path))


def _dataset_name_from_path(path: str) -> str:
    table_path = re.sub(r"(/[^/=]+=[^/]*)+$", "", path)
    return re.sub(r".*/(.+)\.parquet$", r"\1", table_path).replace(",", "%2C")


def _walk_plan(node, stop: Callable) -> Iterator:
    yield node
    if not stop(node):
        for child in (*_seq_to_list(node.children()), *_seq_to_list(node.subqueries())):
            yield from _walk_plan(child, stop)


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def _dataset_alias(node) -> str | None:
    return (
        node.alias().removeprefix(_DATASET_ALIAS_PREFIX)
        if node.nodeName() == "SubqueryAlias" and _DATASET_ALIAS_PREFIX in node.alias()
        else None
    )


def _table_identifier(node) -> tuple[str, str] | None:
    if node.nodeName() != "LogicalRelation" or node.catalogTable().isEmpty():
        return None
    table = node.catalogTable().get()
    return table.database(), table.identifier().table()
