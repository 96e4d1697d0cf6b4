"""Reading source tables and storing intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskweave.session import output_root


def read_table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    table = spark.read.parquet(f"{source_dir}/{name}.parquet")
    return table.select(*columns) if columns else table


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    What follows starts from the written table, so a lost executor costs no recomputation of
    what came before, and the planner knows the table's true size.
    """
    path = f"{output_root(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
