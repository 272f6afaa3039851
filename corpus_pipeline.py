"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as Parquet and read
back as the next stage's input. All stages except the last preserve their input columns. See each
stage's operator for how it handles nulls, duplicate rows, long texts and extra columns. Empty input
produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playshelf.llm.corpus import limit_arrow_batch_size, read_documents, stage_result
from playshelf.llm.language import fit_language_model, filter_by_language_score
from playshelf.llm.minhash import drop_near_duplicates
from playshelf.llm.mixing import plan_mix
from playshelf.llm.pii import redact_pii
from playshelf.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    MIX_WEIGHTS,
    build_packing_manifest,
)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts with no letters or no dominant language.

    A null lang is imputed. If no document is labelled, there is no training data and all rows are kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_language_model(docs)
    return filter_by_language_score(docs, model) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, using five-word shingles and a similarity of at least 0.8.

    Texts that are null or have no words are never treated as duplicates and are kept.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute n_chars. Keeps all rows and preserves nulls."""
    return redact_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights. Upsampled copies keep their id.

    Texts that are null or have no words are dropped.
    """
    limit_arrow_batch_size(spark)
    return plan_mix(
        docs, MIX_WEIGHTS, MIX_BUDGET, MAX_EPOCHS, whole_documents=True
    ).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into training sequences and return one row per segment. A null text is one EOS token."""
    limit_arrow_batch_size(spark)
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in `sf_dir`. Their tables go below `spark.checkpoint.dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
