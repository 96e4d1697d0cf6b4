"""Turn raw documents into a training mix.

Each stage takes the session, the documents that its predecessor kept and the source folder,
and returns documents. ``run`` writes the result of every stage to shared storage and starts
the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskweave.llm.contamination import without_contaminated
from riskweave.llm.credentials import mask_credentials
from riskweave.llm.language import in_known_language, learn_from_documents
from riskweave.llm.mixing import mixed_documents
from riskweave.llm.near_copies import without_near_copies
from riskweave.llm.tables import read_table, stored


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in no known language and fill in missing languages."""
    return in_known_language(docs, learn_from_documents(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return without_near_copies(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return without_contaminated(docs, read_table(spark, source_dir, "benchmark", "item_id", "text"))


def no_credentials(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials inside the texts; every document stays."""
    return mask_credentials(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Draw documents so that the sources meet their target weights; ``copy`` numbers repeats."""
    return mixed_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each),
    ("contamination", no_benchmarks),
    ("credentials", no_credentials),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
