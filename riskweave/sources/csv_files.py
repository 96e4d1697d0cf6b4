"""Headed CSV files that give back every value: outer spaces, quotes, line breaks, empty text.

A file with text columns is one task's work when read, because a quoted text may hold line
breaks; a table written here has one file per task. Files of numbers alone are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from riskweave.sources.schemas import SCHEMAS

CSV_OPTIONS = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "multiLine": True, "escape": '"', "lineSep": "\n",
}
#: An empty field is null and ``""`` is empty text. The reader needs a stand-in for null that is no real text.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0"}


def write_csv_source(table: DataFrame, path: str) -> None:
    table.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_source(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Source ``name`` with its declared types. A wrong header or a value of another type fails the job."""
    has_text = any(isinstance(field.dataType, StringType) for field in SCHEMAS[name])
    return spark.read.options(**{**READ_OPTIONS, "multiLine": has_text}, enforceSchema=False, mode="FAILFAST").schema(SCHEMAS[name]).csv(path)
