"""Reports on the sources themselves: links between tables, column profiles, narrower types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from riskweave.functions.columns import col
from riskweave.session import output_root, run_key
from riskweave.sources.csv_files import read_csv_source, write_csv_source
from riskweave.sources.reader import read_raw, source_path
from riskweave.sources.schemas import SCHEMAS, SOURCE_TABLES

APPLICATIONS = "applications"
#: Child, parent and the key column that links them.
LINKS = (
    ("train_markup", "application_train", "SK_ID_CURR"),
    ("previous_application", APPLICATIONS, "SK_ID_CURR"),
    ("bureau", APPLICATIONS, "SK_ID_CURR"),
    ("installments_payments", APPLICATIONS, "SK_ID_CURR"),
    ("installments_payments", "previous_application", "SK_ID_PREV"),
    ("bureau_balance", "bureau", "SK_ID_BUREAU"),
)
PARENT_TABLES = {APPLICATIONS: ("application_train", "application_test")}
INT_RANGE = (-(2**31), 2**31 - 1)


def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """All rows of a source and its declared columns, as they are."""
    return read_raw(spark, source_path(spark, source_dir, name), name, keep_nan=True).select(*SCHEMAS[name].fieldNames())


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# ----- links


def link_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and keys without a parent, and parents without rows, for each of ``LINKS``.

    Every table is read once and gives one entry per link it takes part in. The entries are
    counted per link and key, first within each task, so nothing is joined and a key that owns
    many rows is one entry per task. A null key has no parent and is no key.
    """

    def entries(name: str) -> DataFrame:
        roles = []
        for i, (child, parent, key) in enumerate(LINKS):
            if name == child:
                roles.append(F.struct(F.lit(i).alias("link"), F.col(key).alias("key"), F.lit(1).alias("child"), F.lit(0).alias("parent")))
            if name in PARENT_TABLES.get(parent, (parent,)):
                roles.append(F.struct(F.lit(i).alias("link"), F.col(key).alias("key"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
        return tables[name].select(F.inline(F.array(*roles)))

    keys = _union([entries(name) for name in tables]).groupBy("link", "key").agg(
        F.sum("child").alias("rows"), ((F.max("parent") == 1) & F.col("key").isNotNull()).alias("has_parent")
    )
    is_orphan = ~F.col("has_parent") & (F.col("rows") > 0)
    counted = keys.groupBy("link").agg(
        F.sum("rows").alias("child_rows"), F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan & F.col("key").isNotNull()).alias("orphan_keys"),
        F.count_if(F.col("has_parent") & (F.col("rows") == 0)).alias("childless_parents"),
    )
    spark = next(iter(tables.values())).sparkSession
    links = spark.createDataFrame([(i, *link) for i, link in enumerate(LINKS)], "link int, child string, parent string, key_column string")
    figures = ("child_rows", "orphan_rows", "orphan_keys", "childless_parents")
    return links.join(counted, "link", "left").select(
        "child", "parent", "key_column", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in figures]
    )


def source_integrity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the links between the seven sources."""
    return link_report({name: _raw(spark, source_dir, name) for name in SOURCE_TABLES})


# ----- column profile


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, missing and distinct values, smallest and largest number of every column.

    Each table's cells are counted per column and value, first within each task, so that a
    frequent value is not gathered. NaN counts as missing; empty text is a value.
    """

    def cell(df: DataFrame, i: int, name: str) -> Column:
        kind = df.schema[name].dataType
        typed = [("whole", LongType()), ("number", DoubleType()), ("text", StringType())]
        return F.struct(F.lit(i).alias("i"), *[(col(name) if kind == t else F.lit(None).cast(t)).alias(alias) for alias, t in typed])

    named = [(t, c, df.schema[c].dataType.simpleString()) for t, df in tables.items() for c in df.columns]
    place = {(t, c): i for i, (t, c, _) in enumerate(named)}
    cells = _union([df.select(F.inline(F.array(*[cell(df, place[t, c], c) for c in df.columns]))) for t, df in tables.items()])
    values = cells.groupBy("i", "whole", "number", "text").agg(F.count(F.lit(1)).alias("n"))
    number = F.coalesce("number", F.col("whole").cast("double"))
    missing = (number.isNull() & F.col("text").isNull()) | F.coalesce(F.isnan("number"), F.lit(False))
    counted = values.groupBy("i").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(missing, F.col("n"))).alias("n_missing"), F.count_if(~missing).alias("n_distinct"),
        F.min(F.when(~missing, number)).alias("min_value"), F.max(F.when(~missing, number)).alias("max_value"),
    )
    spark = next(iter(tables.values())).sparkSession
    columns = spark.createDataFrame([(i, *entry) for i, entry in enumerate(named)], "i int, table string, column string, type string")
    return columns.join(counted, "i", "left").select(
        "table", "column", "type", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_missing", "n_distinct")],
        "min_value", "max_value",
    )


def csv_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the seven sources as headed CSV, read them back with declared types and profile them."""
    out = f"{output_root(spark)}/csv_sources/{run_key(source_dir)}"
    for name in SOURCE_TABLES:
        write_csv_source(_raw(spark, source_dir, name), f"{out}/{name}.csv")
    return profile_columns({name: read_csv_source(spark, f"{out}/{name}.csv", name) for name in SOURCE_TABLES})


# ----- narrower types


def narrowed(table: DataFrame) -> tuple[DataFrame, list[tuple[str, str, str, int]]]:
    """The table in 32-bit numbers where they fit, and ``(column, from, to, rounded rows)``.

    Keys (``SK_ID_...``) stay 64 bits wide, as does a column with an integer out of range or a
    finite number that would become infinite.
    """
    checks = []
    for i, field in enumerate(table.schema.fields):
        c = col(field.name)
        fits, rounded = F.lit(False), F.lit(0)
        if field.dataType == LongType() and not field.name.startswith("SK_ID_"):
            fits = F.coalesce(F.min(c) >= INT_RANGE[0], F.lit(True)) & F.coalesce(F.max(c) <= INT_RANGE[1], F.lit(True))
        elif field.dataType == DoubleType():
            back = c.cast("float").cast("double")
            infinite = F.lit(float("inf"))
            fits = F.count_if((F.abs(back) == infinite) & (F.abs(c) != infinite)) == 0
            rounded = F.count_if(back != c)  # Spark takes NaN as equal to NaN
        checks += [fits.alias(f"fits_{i}"), rounded.alias(f"rounded_{i}")]
    found = table.agg(*checks).first()
    columns, report = [], []
    for i, field in enumerate(table.schema.fields):
        before = field.dataType.simpleString()
        after = {"bigint": "int", "double": "float"}[before] if found[f"fits_{i}"] else before
        columns.append(col(field.name).cast(after).alias(field.name))
        report.append((field.name, before, after, found[f"rounded_{i}"] if after == "float" else 0))
    return table.select(*columns), report


def narrow_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a copy of every source in narrower types; report the types and rounded values."""
    out = f"{output_root(spark)}/narrow/{run_key(source_dir)}"
    rows = []
    for name in SOURCE_TABLES:
        table, report = narrowed(_raw(spark, source_dir, name))
        table.write.mode("overwrite").parquet(f"{out}/{name}.parquet")
        rows += [(name, *entry) for entry in report]
    return spark.createDataFrame(rows, "table string, column string, from_type string, to_type string, n_rounded bigint")
