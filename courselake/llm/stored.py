"""Intermediate results kept as tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from courselake.session import work_path


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written as Parquet and read back, which cuts their lineage.

    Later steps read only the columns they use. Small files are read together,
    so a short table takes few tasks, which matters in loops: the driver keeps
    a record of every task.
    """
    spark = rows.sparkSession
    path = work_path(spark, "stored", uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
