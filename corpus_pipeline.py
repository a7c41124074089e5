"""Prepare a training corpus from raw documents, from quality rules to token ids.

Each stage takes ``(spark, docs, tables_dir)`` and works on everything the stage
before it kept. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.line_quality import keep_good_documents
from tripflow.llm.mixing import mix
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.passages import remove_repeated_passages
from tripflow.llm.pieces import encode_texts, standard_model
from tripflow.llm.storage import stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return keep_good_documents(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; a document left without text goes."""
    return remove_repeated_passages(docs).where("text is null or text != ''").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mixture, repeated where a source's target asks for it."""
    return mix(docs).select(docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return encode_texts(docs, standard_model())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
