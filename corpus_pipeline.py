"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the
``documents`` and ``benchmark`` tables. All but the last return their input columns. Empty input
gives empty output, and extra columns pass through unchanged, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm.decontamination import remove_benchmark_passages
from cardwarden.llm.jaccard_join import drop_near_duplicates
from cardwarden.llm.language_id import identify_languages, train_language_model
from cardwarden.llm.packing import pack_documents
from cardwarden.llm.plans import packing_encoder, read_table
from cardwarden.llm.sentence_spans import remove_repeated_spans
from cardwarden.llm.tasks import releasing_shuffles
from cardwarden.storage.scratch import materialize, materialize_and_clean_up

# Keep a document if its predicted language is at least as likely as all others combined.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages labeled in ``lang``.

    Texts that are null or have no letters are dropped, as is every row if none has a label. A
    row's own label, even if null, does not decide whether it is kept and is not modified.
    Duplicate rows are treated identically.
    """
    model = train_language_model(docs)

    def filter_by_language_score(df: DataFrame) -> DataFrame:
        scored_df = identify_languages(df, model, keep=df.columns)
        return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)

    return _apply_preserving_columns(docs, filter_by_language_score)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and one row per id.

    Documents with no words or no id are never considered duplicates and are kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each repeated passage; see ``_apply_text_removals``."""
    return _apply_text_removals(
        docs, lambda df: remove_repeated_spans(df, keep=df.columns)
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text matching any word 10-gram of a benchmark item; see ``_apply_text_removals``."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_text_removals(
        docs, lambda df: remove_benchmark_passages(df, benchmark_df, keep=df.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the chunks from ``pack_documents`` with their token ids. Null text counts as empty."""
    return pack_documents(docs, packing_encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        *filter_stages, final_stage = (stage for _, stage in STAGES)
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)

    with releasing_shuffles(spark):
        return materialize_and_clean_up(spark, run_stages)


def _apply_text_removals(
    docs: DataFrame, remove_spans: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Remove spans and update ``n_chars``, dropping edited documents with no letter or digit left.

    Documents with no removed spans are unchanged, including those with null or empty text.
    """

    def apply_removals(df: DataFrame) -> DataFrame:
        is_unchanged = F.size("removed_spans") == 0
        retained_df = remove_spans(df).where(
            is_unchanged | F.col("text").rlike(r"[\p{L}\p{N}]")
        )
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.char_length("text")
        )
        return (
            retained_df.withColumn("n_chars", n_chars)
            if "n_chars" in df.columns
            else retained_df
        )

    return _apply_preserving_columns(docs, apply_removals)


def _apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily renaming pass-through columns to avoid name collisions."""
    prefix = f"passed_{uuid4().hex}"
    temp_names = [
        name if name in ("doc_id", "text", "n_chars") else f"{prefix}_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)
