"""Query entry points for a directory containing the documents, labels, benchmark, pages and embeddings tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    language_id,
    language_model,
    line_dedup,
    minhash_dedup,
    mixing,
    quality,
    secret_scan,
    token_store,
)
from boletim.llm.additive_model import AdditiveModel
from boletim.sources.inputs import Inputs
from boletim.workspace import new_output_path, stage

MIX_CONFIG = mixing.MixConfig(weights=(5, 2, 1), budget=1.5, max_passes=2)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_LANGUAGE_FOLDS = 7
_QUALITY_FOLDS = 4
_IDENTIFICATION_FOLDS = 5
_HELD_OUT_FOLD = 2


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("documents")


def _is_held_out(n_folds: int, fold: int = _HELD_OUT_FOLD) -> Column:
    """Return whether a row is in the fold held out from training. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _array_sha256(values: Column) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds, with a unigram baseline."""
    docs = _read_documents(spark, data_dir)
    model = language_model.train_language_model(
        docs.filter(~_is_held_out(_LANGUAGE_FOLDS))
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return language_model.score_documents(docs, model).select(
        "doc_id",
        _is_held_out(_LANGUAGE_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return secret_scan.find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        _array_sha256(format_spans(filter_by_kind(*base_kinds))).alias("base_sha256"),
        F.array_join(format_spans(F.col("secrets")), ",").alias("spans"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labels from three of four folds."""
    labels = Inputs(docs.sparkSession, data_dir).table("labels")
    return quality.fit_quality(docs, labels.filter(~_is_held_out(_QUALITY_FOLDS)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out from training."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    scored = quality.score_quality(docs, train_quality_model(docs, data_dir))
    return scored.select("doc_id", _is_held_out(_QUALITY_FOLDS), "score", "predicted")


def build_token_store(
    docs: DataFrame, tokenizer_dir: str | None = None, path: str | None = None
) -> DataFrame:
    """Write ``docs`` to a new token store and return each document's offset and checksum, read back through the index."""
    spark = docs.sparkSession
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = path or new_output_path(spark, "tokens")
    token_store.write_token_store(
        docs, path, os.path.join(tokenizer_dir, TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return token_store.read_token_store(spark, path).select(
        "doc_id",
        "start",
        "n_tokens",
        F.crc32("ids").alias("ids_crc32"),
        "copy",
        F.lit(path).alias("store"),
    )


def build_mixed_token_store(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run :func:`build_token_store` and write the training order to an ``order`` table in the store's directory.

    Rows that share an id are attributed to the source that sorts first among them.
    """
    path = new_output_path(docs.sparkSession, "tokens")
    stored_docs = stage(build_token_store(docs, tokenizer_dir, path))
    sources = stage(docs.groupBy("doc_id").agg(F.min("source").alias("source")))
    training_order = stage(
        mixing.build_training_order(stored_docs.join(sources, "doc_id", "left"))
    )
    training_order.orderBy("slot", "offset").write.parquet(f"{path}/order")
    return stored_docs


def token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a new token store and return each document's offset and checksum."""
    return build_token_store(_read_documents(spark, data_dir), tokenizer_dir)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and slots in a mix 1.5 times the size of the corpus."""
    documents = mixing.mix_sources(
        _read_documents(spark, data_dir), MIX_CONFIG
    ).documents
    slots = F.array_join(F.col("slots").cast("array<string>"), ",").alias("slots")
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", slots
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-neighbour count, its group, and whether deduplication keeps it."""
    return embedding_dedup.find_similar_vector_groups(
        Inputs(spark, data_dir).table("embeddings")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap the benchmark, with a count and digest of the matched items."""
    contamination = decontamination.find_contamination(
        _read_documents(spark, data_dir), Inputs(spark, data_dir).table("benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        _array_sha256(F.col("item_ids")).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that differ from an earlier line by at most one word."""
    return line_dedup.remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    pages = Inputs(spark, data_dir).table("pages").select("page_id", "url", "html")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_extractor()
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return minhash_dedup.find_near_duplicate_groups(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and language spans with a model trained on labels from four of five folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(_IDENTIFICATION_FOLDS, fold=0)
    profiles = language_id.fit_languages(docs.filter(~held_out))
    spans = F.transform(
        "spans", lambda span: F.concat_ws(":", span["lang"], span["start"], span["end"])
    )
    return language_id.identify_languages(
        docs.select("doc_id", "text"), profiles
    ).select(
        "doc_id",
        held_out,
        "lang_pred",
        "score",
        F.array_join(spans, ",").alias("spans"),
    )
