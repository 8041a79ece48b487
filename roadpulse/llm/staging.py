"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from roadpulse.sources.outputs import shared_dir


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder once and return the written table.

    Later steps read the files instead of repeating the work, a lost executor
    costs nothing that was staged, and Spark knows the table's true size when
    it chooses between a broadcast and a shuffle join.
    """
    path = f"{shared_dir(df.sparkSession)}/roadpulse-llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
