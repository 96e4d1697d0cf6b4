"""Typed reads of the credit sources.

A source is read against its declared schema: a file whose columns are missing or typed
differently fails the job before any data is processed. NaN in double columns becomes NULL,
so that every aggregate skips it as a missing value. Rows with a null key are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from riskweave.session import path_exists
from riskweave.sources.csv_files import read_csv_source
from riskweave.sources.schemas import KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """Raised when a source file does not carry the declared columns and types."""


def check_schema(actual: StructType, declared: StructType, name: str) -> None:
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"{field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating-point column, in one projection."""
    cols: list[Column] = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def key_is_null(name: str) -> Column:
    cond = F.lit(False)
    for k in KEYS[name]:
        cond = cond | F.col(k).isNull()
    return cond


def source_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """The source's Parquet table, or its headed CSV where there is no Parquet."""
    parquet, csv = (f"{source_dir.rstrip('/')}/{name}.{ending}" for ending in ("parquet", "csv"))
    return csv if not path_exists(spark, parquet) and path_exists(spark, csv) else parquet


def read_raw(spark: SparkSession, path: str, name: str, keep_nan: bool = False) -> DataFrame:
    """Read one Parquet or CSV source, checked against its declared schema; NaN becomes NULL unless kept."""
    declared = SCHEMAS[name]
    df = read_csv_source(spark, path, name) if path.endswith(".csv") else spark.read.parquet(path)
    check_schema(df.schema, declared, name)
    extra = [f.name for f in df.schema.fields if f.name not in declared.fieldNames()]
    df = df.select(*declared.fieldNames(), *extra)
    return df if keep_nan else nan_as_null(df)


def read_source(spark: SparkSession, source_dir: str, name: str, keep_nan: bool = False) -> DataFrame:
    """Typed rows of ``name`` whose keys are all present; NaN becomes NULL unless kept."""
    df = read_raw(spark, source_path(spark, source_dir, name), name, keep_nan)
    return df.filter(~key_is_null(name))


class Sources:
    """The seven credit sources of one data set, each read on first use with its declared schema.

    A job that needs two of the tables reads, checks and plans only those two.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark, self._dir, self._read = spark, source_dir, {}

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = read_source(self._spark, self._dir, name)
        return self._read[name]

    application_train = property(lambda self: self.table("application_train"))
    application_test = property(lambda self: self.table("application_test"))
    train_markup = property(lambda self: self.table("train_markup"))
    previous_application = property(lambda self: self.table("previous_application"))
    bureau = property(lambda self: self.table("bureau"))
    bureau_balance = property(lambda self: self.table("bureau_balance"))
    installments_payments = property(lambda self: self.table("installments_payments"))


def load_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(spark, source_dir)
