"""Pseudonymisation and statistical disclosure control."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.hashing import (
    pack_pseudonyms,
    pseudonym,
    shuffle_with_packed_pseudonyms,
)
from boletim.functions.moments import means_from_sums, pooled_mean, score_sums, total
from boletim.layout import PERSONAL_FIELDS, SCHOOL_KEY, SCORES, SUBJECTS
from boletim.operators.conform import existing_columns, find_column
from boletim.operators.skew import fits_broadcast, lookup_join, top_k_per_group
from boletim.workspace import RowCounter, stage

ANONYMOUS_COLUMNS = ("aluno_anon_id", "ano", "codigo_municipio", "co_escola", *SCORES)
ANONYMOUS_DDL = """
    aluno_anon_id string, ano int, codigo_municipio string, co_escola string, nota_mt double, nota_cn double,
    nota_ch double, nota_lc double, nota_redacao double
"""


def pseudonymize(exam: DataFrame, salt: str) -> DataFrame:
    """Add ``aluno_anon_id``, the salted hash of the registration number.

    If that column is missing from the input, sex and age are hashed instead. Such a pseudonym is
    shared by many people, so never join or deduplicate on it. For rows combined from several files,
    the boolean ``names_candidate`` indicates whether the source file had the column.
    """
    identifier = F.concat_ws("_", *existing_columns(exam, ["tp_sexo", "nu_idade"]))
    if find_column(exam, "names_candidate"):
        identifier = F.when(F.col("names_candidate"), F.col("nu_inscricao")).otherwise(
            identifier
        )
    elif find_column(exam, "nu_inscricao"):
        identifier = F.col("nu_inscricao")
    return exam.withColumn("aluno_anon_id", pseudonym(identifier, salt))


def remove_personal_fields(
    df: DataFrame, fields: Sequence[str] = PERSONAL_FIELDS
) -> DataFrame:
    return df.drop(*fields)


def anonymize(exam: DataFrame, salt: str) -> DataFrame:
    """Replace the personal fields with a pseudonym."""
    return remove_personal_fields(pseudonymize(exam, salt))


def aggregate_by_candidate(anonymised: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the row count and score sums per group and pseudonym."""
    return anonymised.groupBy(*by, "aluno_anon_id").agg(
        F.count("*").alias("n_rows"), *score_sums()
    )


def sample_candidates(
    candidate_sums: DataFrame, by: Sequence[str], size: int
) -> DataFrame:
    """Return the ``size`` lowest pseudonyms per group of :func:`aggregate_by_candidate`, with their mean scores.

    Hash order is effectively random, but the sample is deterministic and independent of input order.
    """
    sampled = top_k_per_group(
        candidate_sums.filter(F.col("aluno_anon_id").isNotNull()),
        by,
        ["aluno_anon_id"],
        size,
    )
    return sampled.select(
        *by, "pos", "aluno_anon_id", "n_rows", *means_from_sums(prefix="nota")
    )


def sample_candidates_from_rows(
    anonymised: DataFrame, by: Sequence[str], size: int
) -> DataFrame:
    """Apply :func:`sample_candidates` to anonymised rows, pre-filtering each partition to reduce the shuffle.

    A pseudonym among a group's lowest is also among its lowest in every input partition where it
    occurs, so each task emits only the rows of its local ``size`` lowest pseudonyms.
    """
    partition_window = Window.partitionBy(*by, "_task").orderBy(
        F.asc_nulls_last("aluno_anon_id")
    )
    local_top_k = (
        anonymised.withColumn("_task", F.spark_partition_id())
        .withColumn("_rank", F.dense_rank().over(partition_window))
        .filter(F.col("_rank") <= size)
    )
    return sample_candidates(aggregate_by_candidate(local_top_k, by), by, size)


def erasure_pseudonyms(requests: DataFrame, salt: str) -> DataFrame:
    """Return the distinct pseudonyms for erasure requests, trimming the manually entered registration numbers."""
    return (
        requests.select(pseudonym(F.trim("nu_inscricao"), salt).alias("aluno_anon_id"))
        .dropna()
        .distinct()
    )


def filter_by_pseudonyms(anonymised: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return the rows that match ``pseudonyms``. Rows with a null pseudonym are dropped before the join."""
    return _join_pseudonyms(
        anonymised.dropna(subset="aluno_anon_id"), pseudonyms, "left_semi"
    )


def exclude_pseudonyms(anonymised: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Return the rows not matched by :func:`filter_by_pseudonyms`, in a single pass over ``anonymised``."""
    return _join_pseudonyms(anonymised, pseudonyms, "left_anti")


def _join_pseudonyms(rows: DataFrame, pseudonyms: DataFrame, how: str) -> DataFrame:
    if fits_broadcast(pseudonyms):
        return rows.join(F.broadcast(pseudonyms), "aluno_anon_id", how).select(
            *rows.columns
        )

    # Null is the only skewed join key. It never matches, so its rows can be salted across partitions.
    def add_salt(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_salt", F.expr("if(aluno_anon_id IS NULL, spark_partition_id(), 0)")
        )

    salted_pseudonyms = add_salt(pack_pseudonyms(pseudonyms))
    join_keys = ["aluno_anon_id", "_salt"]
    return shuffle_with_packed_pseudonyms(
        rows, lambda packed: add_salt(packed).join(salted_pseudonyms, join_keys, how)
    ).select(*rows.columns)


def suppress_small_groups(
    schools: DataFrame,
    candidates: DataFrame,
    min_group_size: int = 10,
    id_col: str = "nu_inscricao",
) -> DataFrame:
    """Return each school's subject means, suppressed where fewer than ``min_group_size`` distinct people have a score.

    Duplicate rows count towards the mean but not towards the group size.
    """
    candidate_sums = candidates.groupBy(*SCHOOL_KEY, id_col).agg(*score_sums())
    school_stats = candidate_sums.groupBy(*SCHOOL_KEY).agg(
        *(
            F.struct(
                F.count_if(F.isnotnull(id_col) & (F.col(f"n_{subject}") > 0)).alias(
                    "n_people"
                ),
                pooled_mean(subject).alias("mean_score"),
            ).alias(subject)
            for subject in SUBJECTS
        )
    )
    is_publishable = F.coalesce(
        F.col("figures.n_people") >= min_group_size, F.lit(False)
    )
    return (
        schools.select(*SCHOOL_KEY)
        .join(school_stats, list(SCHOOL_KEY), "left")
        .unpivot(["ano", "co_escola"], list(SUBJECTS), "subject", "figures")
        .select(
            "ano",
            "co_escola",
            "subject",
            (~is_publishable).alias("suppressed"),
            *(
                F.when(is_publishable, F.col("figures")[name]).alias(name)
                for name in ("n_people", "mean_score")
            ),
        )
    )


def generalize(
    anonymised: DataFrame,
    quasi_identifiers: Sequence[str],
    min_group_size: int,
    observe: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Enforce k-anonymity per year by masking a row's last ``level`` quasi-identifiers, as few as possible.

    At each level, unreleased rows are grouped by their unmasked quasi-identifiers, treating null as a
    regular value. A group is released if it has at least ``min_group_size`` distinct pseudonyms.
    Rows that remain after the last level are suppressed. A row with an existing ``level`` starts there.
    ``observe``, such as ``RowCounter.watch``, also receives the suppressed rows, with a ``level`` beyond the last.

    Only ``min_group_size`` pseudonyms are evaluated per equivalence class, since more cannot change the
    result. The input rows, which should be staged, are then joined to the undersized classes. The last
    quasi-identifier should have low cardinality, like an age band, because classes that differ only in
    that column are shuffled to the same partition.
    """
    if min_group_size < 1:
        raise ValueError(
            f"A group must have at least one person, not {min_group_size}."
        )
    rows = (
        anonymised
        if find_column(anonymised, "level")
        else anonymised.withColumn("level", F.lit(0))
    )
    generalized = shuffle_with_packed_pseudonyms(
        rows, lambda packed: _generalize_rows(packed, quasi_identifiers, min_group_size)
    )
    return (observe(generalized) if observe else generalized).filter(
        F.col("level") <= len(quasi_identifiers)
    )


def _generalize_rows(
    rows: DataFrame, quasi_identifiers: Sequence[str], min_group_size: int
) -> DataFrame:
    def with_group_key(df: DataFrame, level: int) -> DataFrame:
        unmasked_cols = [
            f"_cell.{name}"
            for name in ("ano", *quasi_identifiers[: len(quasi_identifiers) - level])
        ]
        return df.withColumn(
            "_group",
            F.struct(*unmasked_cols, F.expr(f"_cell.level <= {level} AS takes_part")),
        )

    rows = rows.withColumn("_cell", F.struct("ano", *quasi_identifiers, "level"))
    class_members = rows.select("_cell", "aluno_anon_id").distinct()
    pseudonym_order = F.asc_nulls_last("aluno_anon_id")
    capped_members = top_k_per_group(
        class_members, ["_cell"], [pseudonym_order], min_group_size
    )
    # A group is one equivalence class at level 0 and a few at level 1, so windows check both in one job, without a join.
    with_class_size = capped_members.withColumn(
        "size", F.count("aluno_anon_id").over(Window.partitionBy("_cell"))
    )
    unreleased = with_class_size.filter(f"size < {min_group_size} OR _cell.level > 0")
    group_window = Window.partitionBy("_group")
    ranked = with_group_key(unreleased, 1).withColumn(
        "pos", F.dense_rank().over(group_window.orderBy(pseudonym_order))
    )
    with_group_size = ranked.withColumn(
        "size", F.expr("max(if(aluno_anon_id IS NULL, 0, pos))").over(group_window)
    )
    needs_next_level = f"size < {min_group_size} OR NOT _group.takes_part"
    initial_levels = stage(
        with_group_size.selectExpr(
            "_cell", "aluno_anon_id", f"if({needs_next_level}, 2, 1) AS _level"
        )
    )
    level_updates = [initial_levels.select("_cell", "_level")]
    pending = initial_levels.filter("_level = 2").drop("_level")
    for level in range(2, len(quasi_identifiers) + 1):
        grouped = with_group_key(pending, level)
        group_sizes = grouped.groupBy("_group").agg(
            F.count_distinct("aluno_anon_id").alias("size")
        )
        unreleased_counter = RowCounter()
        unreleased_groups = stage(
            unreleased_counter.watch(group_sizes.filter(needs_next_level))
        )
        if not unreleased_counter.rows():
            break
        pending = stage(
            lookup_join(grouped, unreleased_groups, ["_group"], "left_semi")
        )
        level_updates.append(pending.select("_cell", F.lit(level + 1).alias("_level")))

    final_levels = stage(
        reduce(DataFrame.union, level_updates)
        .groupBy("_cell")
        .agg(F.max("_level").alias("_level"))
    )
    with_level = (
        lookup_join(rows, final_levels, ["_cell"])
        .withColumn("level", F.zeroifnull("_level"))
        .drop("_cell", "_level")
    )
    masked_cols = {
        name: F.when(F.col("level") < len(quasi_identifiers) - i, F.col(name))
        for i, name in enumerate(quasi_identifiers)
    }
    return with_level.withColumns(masked_cols)


def reidentification_risk(
    candidates: DataFrame,
    by: Sequence[str] = ("ano", "codigo_municipio"),
    quasi_identifiers: Sequence[str] = ("co_escola", "faixa_etaria"),
    k: int = 5,
    id_col: str = "nu_inscricao",
) -> DataFrame:
    """Measure k-anonymity by counting the people in equivalence classes smaller than ``k``.

    Classes are defined by the published ``by`` and ``quasi_identifiers`` columns. Each row with a
    null identifier counts as a separate person.
    """
    classes = candidates.groupBy(*by, *quasi_identifiers).agg(
        (F.count_distinct(id_col) + F.count_if(F.isnull(id_col))).alias("size")
    )
    size = F.col("size")
    at_risk_count = total(F.when(size < k, size))
    return classes.groupBy(*by).agg(
        F.count("*").alias("n_classes"),
        F.sum(size).alias("n_people"),
        F.count_if(size == 1).alias("n_alone"),
        at_risk_count.alias(f"n_below_{k}"),
        F.min(size).alias("min_size"),
        (at_risk_count / F.sum(size)).alias("share_at_risk"),
    )
