"""Session-level helpers: where durable intermediate tables live and how lineage is cut.

Every job that writes stage outputs or cuts lineage uses the folder the cluster names in
``spark.checkpoint.dir``. That folder must be shared storage visible to every executor; the
library never invents a machine-local location on its own.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "riskweave"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder: ``spark.checkpoint.dir``, else the context's own."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, NFS) "
            "so that stage outputs and checkpoints survive executor loss"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> None:
    """Use ``fallback`` only when the session names no checkpoint folder at all."""
    sc = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(fallback)


def output_root(spark: SparkSession) -> str:
    """Folder for the library's durable stage outputs (models, feature tables, reports)."""
    return f"{checkpoint_root(spark)}/{OUTPUT_SUBDIR}"


def run_key(*parts) -> str:
    """Short stable digest of the inputs and settings that determine a stage output."""
    blob = json.dumps(parts, sort_keys=True, default=str)
    return hashlib.sha1(blob.encode()).hexdigest()[:16]


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used before iterative work (model fits, selection loops) so that a lost executor
    recomputes from the checkpoint rather than from the raw sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that holds it (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself for short-lived files."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def stored_once(path: str, df: DataFrame, file_format: str = "parquet") -> DataFrame:
    """Read the table at ``path``, after writing ``df`` there if nothing is stored yet.

    ``path`` must name all that ``df`` depends on. A later call leaves the files of earlier
    results as they are.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").format(file_format).option("header", True).save(path)
    return spark.read.format(file_format).option("header", True).schema(df.schema).load(path)
