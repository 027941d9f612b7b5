"""A training corpus from raw documents, in five stages that each read what the one before wrote.

Toxic documents go, one document of each group of near copies stays, personal data is masked, the
sources are mixed to flatter weights, and the result is packed into batches of similar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm import length_buckets, personal_data, similar_sets, source_mixing, toxicity_chain
from sylva.session import new_output_dir
from sylva.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain, fitted on the labels table, doesn't find toxic."""
    chain = toxicity_chain.table_chain(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(~toxicity_chain.is_toxic(F.col("text"), chain))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 0.8 similar or more."""
    return similar_sets.one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    masked = personal_data.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice, in the order of the mix."""
    return source_mixing.mixing_plan(docs).orderBy("mix_position").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and the place in it of every document."""
    return length_buckets.length_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the batches."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_output_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
