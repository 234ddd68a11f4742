"""Box plots, histograms, percentiles and distinct counts."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.features import bucket
from boletim.functions.moments import total
from boletim.layout import SCHOOL_KEY, SCORE_RANGE, SUBJECTS
from boletim.operators.schools import subject_statistics, with_district
from boletim.operators.skew import lookup_join, with_running_aggregates, salted_join
from boletim.workspace import stage

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
BOX_COLUMNS = (*QUARTILES, "whisker_low", "whisker_high", "n_outliers")
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Maximum rows per group that a single task sorts in memory.
SMALL_GROUP_THRESHOLD = 100_000


def exact_quantiles(
    frequencies: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    chunks: int | None = None,
) -> DataFrame:
    """Compute interpolated quantiles per group from a frequency table of ``keys``, distinct ``value`` and count ``n``.

    Spark's ``percentile`` holds all of a group's values in one task. Here a distributed cumulative
    count gives each value its rank range, and only values whose range contains a target rank
    contribute. Groups with a null key are excluded. ``frequencies`` is read more than once.
    """
    ranked = with_running_aggregates(
        frequencies, keys, ["value"], {"upto": F.col("n")}, chunks=chunks
    )
    group_sizes = frequencies.groupBy(*keys).agg(F.sum("n").alias("size"))

    def value_at(position: Column) -> Column:
        in_rank_range = (position >= F.col("upto") - F.col("n")) & (
            position < F.col("upto")
        )
        return F.max(F.when(in_rank_range, F.col("value")))

    return (
        salted_join(ranked, group_sizes, keys, "inner", hot_keys_from=frequencies)
        .groupBy(*keys, "size")
        .agg(
            *(
                _interpolate_quantile(probability, value_at).alias(name)
                for name, probability in quantiles.items()
            )
        )
    )


def _interpolate_quantile(
    probability: float, value_at: Callable[[Column], Column]
) -> Column:
    """Linearly interpolate a quantile over ``size`` sorted values with zero-based positions."""
    position = (F.col("size") - 1) * probability
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def school_boxplot(
    schools: DataFrame,
    candidates: DataFrame,
    subject: str = "mt",
    iqr_factor: float = 1.5,
    small_group: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute exact quartiles, whiskers and the outlier count for each school's scores."""
    keys = list(SCHOOL_KEY)
    scores = candidates.dropna(subset=keys).select(
        *keys, F.col(f"nota_{subject}").alias("value")
    )
    box_stats = box_plots(scores, keys, iqr_factor, small_group).join(
        schools.select(*keys), keys, "left_semi"
    )
    return box_stats.select("ano", "co_escola", "n_scored", *BOX_COLUMNS)


def box_plots(
    scores: DataFrame,
    keys: Sequence[str],
    iqr_factor: float = 1.5,
    small_group: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute exact ``n_scored``, ``mean_score`` and ``BOX_COLUMNS`` for each group with a ``value`` and no null key.

    Whiskers end at the most extreme values within ``iqr_factor`` interquartile ranges of the box. Group
    sizes are counted first, reading only the key columns. Groups of up to ``small_group`` rows need a
    single shuffle, while larger groups are ranked across multiple tasks.
    """
    large_group_keys = stage(
        scores.groupBy(*keys).count().filter(F.col("count") > small_group).select(*keys)
    )
    if large_group_keys.isEmpty():
        box_stats = _small_group_box_plots(scores, keys, iqr_factor)
    else:
        small_groups, large_groups = (
            lookup_join(scores, large_group_keys, keys, how)
            for how in ("left_anti", "left_semi")
        )
        box_stats = _small_group_box_plots(small_groups, keys, iqr_factor).unionByName(
            _large_group_box_plots(large_groups, keys, iqr_factor)
        )
    return box_stats.select(
        *keys, F.col("size").alias("n_scored"), "mean_score", *BOX_COLUMNS
    )


def _small_group_box_plots(
    scores: DataFrame, keys: Sequence[str], iqr_factor: float
) -> DataFrame:
    def value_at(position: Column) -> Column:
        return F.get("values", position.cast("int"))

    return (
        scores.groupBy(*keys)
        .agg(
            F.count("value").alias("size"),
            F.avg("value").alias("mean_score"),
            F.sort_array(F.collect_list("value")).alias("values"),
        )
        .filter(F.col("size") > 0)
        .withColumns(
            {
                name: _interpolate_quantile(probability, value_at)
                for name, probability in QUARTILES.items()
            }
        )
        .withColumn(
            "inside",
            F.filter("values", lambda value: _within_fences(value, iqr_factor)),
        )
        .select(
            *keys,
            "size",
            "mean_score",
            *QUARTILES,
            F.array_min("inside").alias("whisker_low"),
            F.array_max("inside").alias("whisker_high"),
            (F.col("size") - F.array_size("inside")).alias("n_outliers"),
        )
    )


def _large_group_box_plots(
    scores: DataFrame, keys: Sequence[str], iqr_factor: float
) -> DataFrame:
    return frequency_box_plots(
        scores.groupBy(*keys, "value").agg(F.count("value").alias("n")),
        keys,
        iqr_factor,
    )


def frequency_box_plots(
    frequencies: DataFrame, keys: Sequence[str], iqr_factor: float = 1.5
) -> DataFrame:
    """Compute :func:`box_plots` statistics from a frequency table (``value``, ``n``), returning the count as ``size``."""
    frequencies = stage(frequencies.filter(F.col("n") > 0))
    quartiles = stage(exact_quantiles(frequencies, keys, QUARTILES))
    is_inlier = F.col("inside")
    return (
        lookup_join(frequencies, quartiles, keys, "inner")
        .withColumn("inside", _within_fences(F.col("value"), iqr_factor))
        .groupBy(*keys, "size", *QUARTILES)
        .agg(
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_score"),
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            total(F.when(~is_inlier, F.col("n"))).alias("n_outliers"),
        )
    )


def _within_fences(value: Column, iqr_factor: float) -> Column:
    """Check whether ``value`` is within the Tukey fences, to six decimal places.

    Rounding is slow, so it is applied only to values that fail the unrounded comparison.
    """
    margin = (F.col("q3") - F.col("q1")) * iqr_factor
    low = F.col("q1") - margin
    high = F.col("q3") + margin
    return value.between(low, high) | F.round(value, 6).between(
        F.round(low, 6), F.round(high, 6)
    )


def school_histogram(
    schools: DataFrame,
    candidates: DataFrame,
    subjects: Sequence[str] = SUBJECTS,
    bins: int = 20,
) -> DataFrame:
    """Compute counts and shares of each school's scores in equal-width bins, excluding out-of-range scores."""
    min_score, max_score = SCORE_RANGE
    bin_width = (max_score - min_score) / bins
    binned = candidates.select(
        *SCHOOL_KEY,
        *(
            bucket(f"nota_{subject}", min_score, max_score, bins).alias(subject)
            for subject in subjects
        ),
    )
    counts = (
        binned.unpivot(list(SCHOOL_KEY), list(subjects), "subject", "bin")
        .groupBy(*SCHOOL_KEY, "subject", "bin")
        .agg(F.count("bin").alias("n_candidates"))
        .filter(F.col("n_candidates") > 0)
        .join(schools.select(*SCHOOL_KEY), list(SCHOOL_KEY), "left_semi")
    )
    total_candidates = F.sum("n_candidates").over(
        Window.partitionBy(*SCHOOL_KEY, "subject")
    )
    return counts.select(
        "ano",
        "co_escola",
        "subject",
        ((F.col("bin") - 1) * bin_width + min_score).cast("int").alias("bin_start"),
        "n_candidates",
        (F.col("n_candidates") / total_candidates).alias("share"),
    )


def approx_percentiles(
    candidates: DataFrame,
    by: Sequence[str] = ("ano", "codigo_municipio"),
    subjects: Sequence[str] = SUBJECTS,
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate score percentiles to within ``rank_error`` of the true rank, using bounded-size mergeable sketches."""
    probabilities = ", ".join(f"{probability}D" for probability in PERCENTILES.values())
    estimates = (
        f"percentile_approx({{}}, array({probabilities}), {round(1 / rank_error)})"
    )
    summaries = subject_statistics(
        candidates, by, subjects, n_scored="count({})", estimates=estimates
    )
    return summaries.filter(F.col("n_scored") > 0).select(
        *by,
        "subject",
        "n_scored",
        *(F.col("estimates")[i].alias(name) for i, name in enumerate(PERCENTILES)),
    )


def approx_volumes(
    candidates: DataFrame, municipalities: DataFrame, precision: int = 14
) -> DataFrame:
    """Estimate distinct candidate and school counts per district, per year and overall.

    One pass builds a HyperLogLog sketch per district and year, and the rollup levels merge those
    sketches. The standard error is 1.04 / sqrt(2 ** ``precision``), or 0.8% by default.
    """
    estimate_cols = {"est_candidates": "nu_inscricao", "est_schools": "co_escola"}

    def build_sketch(name: str) -> Column:
        # Hash first: the sketch would otherwise skip empty strings, which count as values here.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), precision
        )

    sketches = (
        with_district(candidates, municipalities)
        .groupBy("ano", "diretoria")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                build_sketch(source).alias(name)
                for name, source in estimate_cols.items()
            ),
        )
    )
    level = (
        F.when(F.grouping_id() == 0, "diretoria")
        .when(F.grouping_id() == 1, "ano")
        .otherwise("total")
    )
    return (
        sketches.rollup("ano", "diretoria")
        .agg(
            level.alias("level"),
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in estimate_cols
            ),
        )
        .select("level", "ano", "diretoria", "n_rows", *estimate_cols)
    )
