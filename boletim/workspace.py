"""Working directories on shared storage, and session config helpers for jobs.

Intermediate results are written under ``spark.checkpoint.dir``. Unlike cached blocks, they survive
executor loss, and the optimizer knows their actual size when it plans a join.
"""

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boletim.filesystem import OwnedDirectory, qualify_path
from boletim.functions.hashing import PSEUDONYM_COLUMN

log = logging.getLogger(__name__)

# Spark redacts settings whose name contains "secret" from its logs.
SALT_CONFIG_KEY = "spark.boletim.secret.salt"
SALT_ENV_VAR = "BOLETIM_SALT"

_scratch_roots: dict[str, str] = {}
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder on storage that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boletim-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for persistent output, for callers that do not specify an output directory."""
    return f"{get_shared_root(spark)}/boletim/{generate_unique_name(prefix)}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, deleted when its :func:`scratch_scope` or the application exits."""
    return f"{_scratch_scope.get() or _get_scratch_root(spark)}/{generate_unique_name(prefix)}"


def _get_scratch_root(spark: SparkSession) -> str:
    root = get_shared_root(spark)
    if root not in _scratch_roots:
        if not is_local(spark) and qualify_path(spark, root).startswith("file:"):
            log.warning(
                "%s is a file path. Jobs fail unless every executor has it mounted.",
                root,
            )
        scratch_dir = OwnedDirectory(
            spark, f"{root}/boletim/{generate_unique_name('scratch')}"
        )
        scratch_dir.remove_on_exit()
        _scratch_roots[root] = scratch_dir.path
    return _scratch_roots[root]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged within the block on exit, so that long-running applications do not accumulate scratch files.

    DataFrames that read the staged data must not be used after the block.
    """
    scratch_dir = OwnedDirectory(spark, new_scratch_path(spark, "scope"))
    token = _scratch_scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch_dir.remove()


def choose_scratch_codec(df: DataFrame) -> str | None:
    """Return zstd if ``df`` has pseudonyms, whose hex digits Snappy cannot compress, else None (session default)."""
    return "zstd" if PSEUDONYM_COLUMN in df.columns else None


def stage(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in a new directory and read it back, to avoid recomputing it downstream."""
    path = path or new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=choose_scratch_codec(df))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without a scan. It is huge if the source size is unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


class RowCounter:
    """Counts the rows that flow through a DataFrame during the next action, without an extra scan."""

    def __init__(self):
        self._observation = Observation()

    def watch(
        self, df: DataFrame, where: Column | None = None, **extra_metrics: Column
    ) -> DataFrame:
        metrics = {
            "rows": F.count("*") if where is None else F.count_if(where),
            **extra_metrics,
        }
        return df.observe(
            self._observation, *(metric.alias(name) for name, metric in metrics.items())
        )

    def rows(self) -> int:
        """Return the row count once the action completes, or 0 if the optimizer pruned the observed branch."""
        return self.measures().get("rows", 0)

    def measures(self) -> dict:
        """Return the row count and extra metrics by name, or an empty dict if the observed branch was pruned."""
        try:
            return self._observation.get
        except Py4JJavaError as error:
            # PySpark fails an assertion on the empty metrics of a branch that the optimizer pruned.
            if error.java_exception.getClass().getName() != "java.lang.AssertionError":
                raise
            return {}


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply performance settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def overridden(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def get_session_salt(spark: SparkSession) -> str:
    """Return the salt for the built-in queries. Operators and jobs always take their salt as an argument."""
    salt = spark.conf.get(SALT_CONFIG_KEY, None) or os.environ.get(SALT_ENV_VAR)
    if not salt:
        raise ValueError(
            f"Pseudonyms need a secret salt: set {SALT_CONFIG_KEY} or the variable {SALT_ENV_VAR}."
        )
    return salt
