"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.sources.workspace import run_folder


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in a new folder below the shared one, and read back.

    Use it for a small result that several later steps need: it is computed once, and
    steps that read it can be repeated anywhere.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
