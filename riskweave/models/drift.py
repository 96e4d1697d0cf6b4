"""Train-versus-test drift: a classifier two-sample test and the OOS markup it implies.

Training applications (origin 0) and test applications (origin 1) are stacked; a boosted
tree classifier of origin is cross-fitted on stratified folds, so every row gets an
out-of-fold probability of looking like a test row. Its ROC-AUC measures drift (0.5 when
both come from one distribution), and training rows at or above a cut-off become OOS.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.models import gbt
from riskweave.models.design import categorical_features
from riskweave.operators import metrics
from riskweave.operators.folds import stratified_folds
from riskweave.plans.cleaning import clean_application
from riskweave.plans.feature_table import source_fingerprint
from riskweave.session import materialize, output_root, path_exists, run_key
from riskweave.sources.reader import load_sources

DRIFT = gbt.Settings(n_trees=100, learning_rate=0.1, leaves=16, feature_fraction=1.0)


def origin_rows(spark: SparkSession, source_dir: str) -> tuple[DataFrame, list[str]]:
    src = load_sources(spark, source_dir)
    train = src.application_train.withColumn("origin", F.lit(0))
    test = src.application_test.withColumn("origin", F.lit(1))
    both = clean_application(train.unionByName(test, allowMissingColumns=True))
    features = [c for c in src.application_train.columns if c not in ("SK_ID_CURR", "TARGET")]
    return both.select("SK_ID_CURR", F.col("origin").cast("bigint").alias("TARGET"), *features), features


def out_of_fold_origin(spark: SparkSession, source_dir: str, settings=DRIFT, k: int = 5, seed: int = 42) -> DataFrame:
    """(SK_ID_CURR, origin, p_test): out-of-fold probability of being a test application."""
    key = run_key("drift", source_dir, source_fingerprint(spark, source_dir), asdict(settings), k, seed)
    path = f"{output_root(spark)}/drift/{key}"
    if not path_exists(spark, f"{path}/oof/_SUCCESS"):
        rows, features = origin_rows(spark, source_dir)
        cats = categorical_features(rows, features)
        folds = stratified_folds(rows.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR", "TARGET", k, seed)
        data = materialize(rows.join(folds.select("SK_ID_CURR", "fold"), "SK_ID_CURR"))

        def run_fold(f: int) -> str:
            model = gbt.fit(data.filter(F.col("fold") != f), features, cats, settings)
            out = f"{path}/folds/{f}"
            gbt.predict(model, data.filter(F.col("fold") == f), keep=("SK_ID_CURR", "TARGET"), out="p_test").write.mode(
                "overwrite"
            ).parquet(out)
            return out

        with ThreadPoolExecutor(max_workers=k) as pool:
            parts = list(pool.map(run_fold, range(k)))
        spark.read.parquet(*parts).write.mode("overwrite").parquet(f"{path}/oof")
    return spark.read.parquet(f"{path}/oof").select("SK_ID_CURR", F.col("TARGET").alias("origin"), "p_test")


def drift_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    oof = out_of_fold_origin(spark, source_dir)
    res = metrics.auc_and_ap(metrics.score_steps(oof.withColumn("g", F.lit(1)), ["g"], "p_test", "origin"), ["g"])
    return res.select(
        (F.col("n") - F.col("positives")).alias("n_train"), F.col("positives").alias("n_test"), F.col("roc_auc").alias("drift_auc")
    )


def adversarial_split(spark: SparkSession, source_dir: str, cutoff: float = 0.6) -> DataFrame:
    """Tag each training application OOS when its out-of-fold P(test) reaches ``cutoff``.

    The markup table is written together with the drift ROC-AUC it rests on.
    """
    oof = out_of_fold_origin(spark, source_dir).filter(F.col("origin") == 0)
    tagged = oof.select(
        "SK_ID_CURR", "p_test", F.when(F.col("p_test") >= cutoff, F.lit("OOS")).otherwise(F.lit("TRAIN")).alias("SAMPLE")
    )
    out = f"{output_root(spark)}/markup/{run_key(source_dir, cutoff, source_fingerprint(spark, source_dir))}"
    tagged.select("SK_ID_CURR", "SAMPLE").write.mode("overwrite").parquet(f"{out}/markup")
    drift_auc(spark, source_dir).write.mode("overwrite").parquet(f"{out}/drift_auc")
    return tagged
