"""Pipeline that turns raw documents into a training-ready token store.

Each stage consumes the previous stage's full output and is materialized as Parquet under
``spark.checkpoint.dir`` before the next begins, so executor loss recomputes at most part of one stage.
All stages but the last return input rows unmodified, with all of their columns. See each operator's
docstring for how it handles nulls, empty texts and duplicate rows. No stage truncates long texts,
and an empty input table produces an empty store.
"""

from pyspark.sql import DataFrame, SparkSession

from boletim.llm import decontamination, minhash_dedup, mixing, quality, queries
from boletim.sources.inputs import Inputs
from boletim.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the ``labels`` table. Null text is scored as empty."""
    return quality.drop_low_quality(docs, queries.train_quality_model(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Texts without words are never duplicates."""
    return minhash_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, Inputs(spark, sf_dir).table("benchmark")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights. Texts without words are dropped."""
    return mixing.select_mixed_documents(docs, queries.MIX_CONFIG)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, duplicates included, and their training order to a new token store; return path and checksum."""
    return queries.build_mixed_token_store(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = Inputs(spark, sf_dir).table("documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
