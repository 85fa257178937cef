"""Cutting lineage by writing a table to the shared working folder.

A written Parquet table is computed once, survives the loss of any
executor, and gives the optimizer exact file sizes for later joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from topiclens.session import fresh_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh path in the working folder and read it back."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
