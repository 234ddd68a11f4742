"""Lineage log queries: history, freshness, run status, upstream dependencies and failure impact.

Each log row is an attempt to write a ``dataset`` from its ``origens``. Rows with the same
``evento_id`` are duplicates, and events are ordered by ``registrado_em``, then ``evento_id``.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.functions.moments import total
from boletim.operators.skew import (
    ROWS_PER_TASK,
    many_to_many_join,
    find_hot_keys,
    key_sketch,
    max_join_rows_per_key,
    with_running_aggregates,
    salted_join,
)
from boletim.workspace import RowCounter, new_scratch_path, stage, generate_unique_name

SUCCESS = "ok"
_EVENT_ORDER = ("registrado_em", "evento_id")


def _distinct_events(log: DataFrame, *columns: str) -> DataFrame:
    rows_written = F.col("metricas.linhas_gravadas").alias("rows_written")
    return log.select(
        "dataset", *_EVENT_ORDER, "status", rows_written, *columns
    ).distinct()


def _succeeded() -> Column:
    return F.col("status") == SUCCESS


def _latest_event(*columns: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the latest event's ordering keys and ``columns``."""
    event = F.struct(*_EVENT_ORDER, *columns)
    return F.max(event if where is None else F.when(where, event))


def history(log: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return numbered events for one or all datasets, with the row count change between successful writes."""
    if dataset is not None:
        log = log.filter(F.col("dataset") == dataset)
    # The struct distinguishes a success with a null row count from an event that should be skipped.
    last_success = F.when(_succeeded(), F.struct("rows_written"))
    events = _distinct_events(log, "etapa", "versao")
    numbered = with_running_aggregates(
        events,
        ["dataset"],
        _EVENT_ORDER,
        totals={"seq": F.lit(1)},
        previous={"before": last_success},
    )
    return numbered.select(
        "evento_id",
        "dataset",
        F.col("seq").cast("int"),
        "etapa",
        "status",
        "versao",
        "registrado_em",
        "rows_written",
        F.when(
            _succeeded(), F.col("rows_written") - F.col("before.rows_written")
        ).alias("rows_change"),
    )


def freshness(log: DataFrame) -> DataFrame:
    """Return the time, row count and code version of each dataset's last successful write, and the failure count since."""
    last_success = (
        log.filter(_succeeded())
        .withColumn("rows_written", F.col("metricas.linhas_gravadas"))
        .groupBy("dataset")
        .agg(_latest_event("rows_written", "versao").alias("success"))
    )
    attempts = log.select("dataset", *_EVENT_ORDER).distinct()
    is_after_success = F.isnull("success") | (
        F.struct(*_EVENT_ORDER)
        > F.struct(*(f"success.{name}" for name in _EVENT_ORDER))
    )
    return (
        salted_join(attempts, last_success, ["dataset"], hot_keys_from=log)
        .groupBy(
            "dataset",
            F.col("success.registrado_em").alias("last_update"),
            F.col("success.rows_written").alias("volume"),
            F.col("success.versao").alias("version"),
        )
        .agg(F.count_if(is_after_success).alias("failures_since"))
    )


def run_status(log: DataFrame) -> DataFrame:
    """Return each run's duration, retries and outcome. ``resume_at`` is the first dataset it left unfinished."""
    per_dataset = (
        _distinct_events(log, "execucao_id")
        .groupBy("execucao_id", "dataset")
        .agg(
            F.min("registrado_em").alias("started"),
            _latest_event("status").alias("last"),
            F.count("*").alias("n_events"),
            total(F.when(_succeeded(), F.col("rows_written"))).alias("rows_written"),
        )
    )
    unfinished = F.when(F.col("last.status") != SUCCESS, F.struct("last", "dataset"))
    resume_at = F.min(unfinished)["dataset"]
    return per_dataset.groupBy("execucao_id").agg(
        F.min("started").alias("started"),
        F.max("last.registrado_em").alias("ended"),
        F.count("*").alias("n_datasets"),
        (F.sum("n_events") - F.count("*")).alias("n_retries"),
        F.when(resume_at.isNull(), "completed").otherwise("stopped").alias("outcome"),
        resume_at.alias("resume_at"),
        F.sum("rows_written").alias("rows_written"),
    )


def links(log: DataFrame) -> DataFrame:
    """Return the distinct edges from each successfully written ``dataset`` to an ``origin`` it read, without self-loops."""
    edges = log.filter(_succeeded()).select(
        "dataset", F.explode("origens").alias("origin")
    )
    return edges.filter(F.col("origin") != F.col("dataset")).distinct()


class _GraphSearchState:
    """Accumulated graph search results. Each iteration writes a subdirectory, and all are read back in a single scan."""

    def __init__(self, spark: SparkSession):
        self._folder = new_scratch_path(spark, "search")
        self.found: DataFrame | None = None
        self.measured: list[dict] = []

    def add(self, df: DataFrame, depth: int, **metrics: Column) -> DataFrame | None:
        """Write newly found rows and return the frontier at ``depth`` hops, or ``None`` if it is empty.

        Each iteration's ``metrics`` are collected during the write.
        """
        is_frontier = F.col("hops") == depth
        counter = RowCounter()
        staged = stage(
            counter.watch(df, is_frontier, **metrics),
            f"{self._folder}/{generate_unique_name('pass')}",
        )
        self.found = df.sparkSession.read.schema(df.schema).parquet(
            self._folder, recursiveFileLookup=True
        )
        self.measured.append(counter.measures())
        return staged.filter(is_frontier) if counter.rows() else None


def find_upstream_datasets(
    log: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each dataset's transitive ancestors with the minimum ``hops``; ``is_source`` marks root ancestors.

    The search depth doubles each iteration: a shortest path of up to 2d hops is one of exactly d
    followed by one of at most d. Each iteration writes only new pairs, so the search terminates even
    with cycles. A dataset with many consumers and many ancestors is a hot key, and is split across
    tasks by the number of paths through it. Sketches collected during each write show whether such
    skew is possible, and paths are counted only if it is.
    """
    search, depth = _GraphSearchState(log.sparkSession), 1

    def record_pairs(pairs: DataFrame) -> DataFrame | None:
        frontier_sketch = key_sketch(F.when(F.col("hops") == depth, F.col("ancestor")))
        return search.add(
            pairs, depth, starts=key_sketch("dataset"), ends=frontier_sketch
        )

    direct_parents = links(log).select(
        "dataset", F.col("origin").alias("ancestor"), F.lit(depth).alias("hops")
    )
    frontier = record_pairs(direct_parents)
    derived = search.found.select(
        F.col("dataset").alias("ancestor"), F.lit(True).alias("is_derived")
    ).distinct()
    while frontier is not None:
        prefixes = frontier.select("dataset", F.col("ancestor").alias("via"))
        suffixes = search.found.withColumnRenamed("dataset", "via")
        max_rows_per_key = sum(
            max_join_rows_per_key(search.measured[-1]["ends"], metrics["starts"])
            for metrics in search.measured
        )
        paths = (
            many_to_many_join(prefixes, suffixes, "via", rows_per_task)
            if max_rows_per_key > rows_per_task
            else prefixes.join(suffixes, "via")
        )
        new_pairs = (
            paths.filter(F.col("dataset") != F.col("ancestor"))
            .groupBy("dataset", "ancestor")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(search.found, ["dataset", "ancestor"], "left_anti")
        )
        depth *= 2
        frontier = record_pairs(new_pairs)

    return salted_join(search.found, derived, ["ancestor"]).select(
        "dataset", "ancestor", "hops", F.isnull("is_derived").alias("is_source")
    )


def failure_impact(
    log: DataFrame, stride: int = 4, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return datasets whose last write failed and everything downstream, with the nearest failure as ``cause``.

    Runs a multi-source breadth-first search from all failures, keeping one row per dataset. Each Spark
    job advances ``stride`` hops and writes the newly visited datasets. If a dataset has very many
    consumers, the join is salted to spread them across tasks.
    """
    edges = stage(links(log))
    is_skewed = not find_hot_keys(edges, ["origin"], rows_per_task).isEmpty()

    def find_consumers(datasets: DataFrame) -> DataFrame:
        origins = datasets.withColumnRenamed("dataset", "origin")
        if is_skewed:
            return salted_join(
                edges, origins, ["origin"], "inner", rows_per_task=rows_per_task
            )
        return edges.join(origins, "origin")

    failed = (
        log.groupBy("dataset")
        .agg(_latest_event("status")["status"].alias("status"))
        .filter(~_succeeded())
    )
    search = _GraphSearchState(log.sparkSession)
    depth = 0
    frontier = search.add(
        failed.select(
            "dataset", F.lit(depth).alias("hops"), F.col("dataset").alias("cause")
        ),
        depth,
    )
    while frontier is not None:
        current_level = frontier.select("dataset", "cause")
        levels = []
        for _ in range(stride):
            depth += 1
            current_level = (
                find_consumers(current_level)
                .groupBy("dataset")
                .agg(F.min("cause").alias("cause"))
            )
            levels.append(current_level.withColumn("hops", F.lit(depth)))
        unvisited = (
            reduce(DataFrame.unionByName, levels)
            .groupBy("dataset")
            .agg(F.min(F.struct("hops", "cause")).alias("nearest"))
            .join(search.found, "dataset", "left_anti")
        )
        frontier = search.add(unvisited.select("dataset", "nearest.*"), depth)
    return search.found
