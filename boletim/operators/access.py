"""Role-based district filtering and access log auditing.

These are filters and audits over data, not a security boundary. Access log rows with the same
``acesso_id`` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.functions.utc import utc_hour
from boletim.operators.skew import lookup_join

EXPORT_ACTIONS = ("exportar_csv", "exportar_pdf")


def is_export() -> Column:
    return F.col("acao").isin(*EXPORT_ACTIONS)


def deduplicate_accesses(log: DataFrame) -> DataFrame:
    """Return one row per access. Map-side aggregation handles any number of duplicates before the shuffle."""
    return log.select(
        "acesso_id", "usuario_id", "relatorio", "acao", "diretoria", "acessado_em"
    ).distinct()


def granted_districts(grants: DataFrame) -> DataFrame:
    return grants.select("papel", "diretoria").dropna().distinct()


def scope_to_roles(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Return each row once per role (``papel``) that has access to its ``diretoria``."""
    return lookup_join(df, granted_districts(grants), ["diretoria"], "inner").select(
        "papel", *df.columns
    )


def summarize_accesses(log: DataFrame) -> DataFrame:
    """Count accesses, exports and distinct districts per user and report, with first and last access times."""
    return (
        deduplicate_accesses(log)
        .groupBy("usuario_id", "relatorio")
        .agg(
            F.count("*").alias("n_accesses"),
            F.count_if(is_export()).alias("n_exports"),
            F.count_distinct("diretoria").alias("n_districts"),
            F.min("acessado_em").alias("first_access"),
            F.max("acessado_em").alias("last_access"),
        )
    )


def hourly_counts(accesses: DataFrame) -> DataFrame:
    """Count already deduplicated accesses per UTC hour and report."""
    return accesses.groupBy(
        utc_hour("acessado_em").alias("hour_start"), "relatorio"
    ).agg(
        F.count("*").alias("n_accesses"),
        F.count_if(is_export()).alias("n_exports"),
        F.count_if(F.isnull("usuario_id")).alias("n_anonymous"),
    )


def find_violations(log: DataFrame, users: DataFrame, grants: DataFrame) -> DataFrame:
    """Return accesses to districts not granted to any of the user's roles, each with a ``reason``.

    Permissions are first aggregated to one row per user, so the log is joined once and only the
    violations are shuffled for deduplication.
    """
    roles = users.select(
        "usuario_id", F.explode_outer(F.array_distinct("papeis")).alias("papel")
    )
    permissions = (
        lookup_join(roles, granted_districts(grants), ["papel"])
        .groupBy("usuario_id")
        .agg(
            (F.count("papel") > 0).alias("has_role"),
            F.collect_set("diretoria").alias("permitted"),
        )
    )
    reason = (
        F.when(F.isnull("usuario_id"), "anonymous")
        .when(F.isnull("has_role"), "unknown_user")
        .when(~F.col("has_role"), "no_role")
        .when(~F.array_contains("permitted", F.col("diretoria")), "not_granted")
    )
    columns = ["acesso_id", "usuario_id", "relatorio", "diretoria", "acessado_em"]
    district_accesses = log.filter(F.isnotnull("diretoria")).select(*columns)
    checked = lookup_join(district_accesses, permissions, ["usuario_id"]).select(
        *columns, reason.alias("reason")
    )
    return checked.dropna(subset="reason").distinct()
