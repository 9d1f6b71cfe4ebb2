"""Prepare a corpus for training: filter, deduplicate, mix and tokenize ``documents``.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes each
result to the shared checkpoint folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepwell.llm import bpe, mixing, quality_rules, similarity_join, toxicity
from keepwell.sources.store import stage


def toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text isn't toxic."""
    return toxicity.drop_toxic(spark, docs, sf_dir)


def poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.keep_good(spark, docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return similarity_join.one_of_each_class(spark, docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as the mix takes it."""
    return mixing.mix_by_curriculum(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts."""
    return bpe.with_token_ids(spark, docs)


STAGES = [("toxicity", toxic_texts), ("quality rules", poor_texts), ("near copies", near_copies),
          ("source mix", source_mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
