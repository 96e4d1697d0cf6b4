"""Durable model stages shared by the model jobs.

Each stage writes its outputs under the session's shared output folder, keyed by the
source files, the settings and the features, and is reused by later jobs instead of being
refitted: the default model (fit on TRAIN, stored with metadata, scores for every training
application) and the cross-validation run (fold models, their predictions and gains).
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.models import gbt
from riskweave.models.binning import learn_bins, with_codes
from riskweave.models.design import SHORT_LIST, categorical_features, design_matrix, test_matrix
from riskweave.models.store import load_model, metadata_frame, save_model
from riskweave.models.trees import feature_gains
from riskweave.operators.folds import stratified_folds
from riskweave.plans.feature_table import TABLES_VERSION, source_fingerprint
from riskweave.session import materialize, output_root, path_exists, run_key

STAGE_VERSION = 2


def stage_key(spark, source_dir, *parts) -> str:
    return run_key(STAGE_VERSION, TABLES_VERSION, source_dir, source_fingerprint(spark, source_dir), *parts)


def default_model_dir(spark, source_dir, settings=gbt.DEFAULT, features=SHORT_LIST) -> str:
    return f"{output_root(spark)}/models/default/{stage_key(spark, source_dir, asdict(settings), list(features))}"


def default_model(
    spark: SparkSession, source_dir: str, settings=gbt.DEFAULT, features=SHORT_LIST, creator="riskweave",
    cv_score=None, lb_score=None, refit: bool = False,
) -> str:
    """Fit on TRAIN rows (when not stored yet), store model and metadata, score training rows."""
    path = default_model_dir(spark, source_dir, settings, features)
    if not refit and path_exists(spark, f"{path}/scored/_SUCCESS"):
        return path
    dm = materialize(design_matrix(spark, source_dir, features))
    train = dm.filter(F.col("SAMPLE") == "TRAIN")
    model = gbt.fit(train, features, categorical_features(dm, features), settings)
    meta = metadata_frame(spark, features, train.count(), creator, cv_score, lb_score)
    save_model(spark, model, meta, path)
    gbt.predict(model, dm).write.mode("overwrite").parquet(f"{path}/scored")
    return path


def default_scores(spark: SparkSession, source_dir: str, settings=gbt.DEFAULT, features=SHORT_LIST) -> DataFrame:
    """(SK_ID_CURR, TARGET, SAMPLE, PD) for every training application, TRAIN in-sample."""
    return spark.read.parquet(f"{default_model(spark, source_dir, settings, features)}/scored")


def cv_dir(spark, source_dir, settings=gbt.DEFAULT, features=SHORT_LIST, k=5, seed=42) -> str:
    return f"{output_root(spark)}/cv/{stage_key(spark, source_dir, asdict(settings), list(features), k, seed)}"


def cross_validation(
    spark: SparkSession, source_dir: str, settings=gbt.DEFAULT, features=SHORT_LIST, k: int = 5, seed: int = 42,
) -> str:
    """Fit one model per stratified fold of TRAIN rows; store fold predictions and gains.

    Predictions are a long table (SK_ID_CURR, fold, part, TARGET, score) where part is
    'train' (the fold model's own training rows), 'valid' (its held-out fold), 'oos' or
    'test'. All fits share one stored table of coded features and run side by side.
    """
    path = cv_dir(spark, source_dir, settings, features, k, seed)
    if path_exists(spark, f"{path}/predictions/_SUCCESS") and path_exists(spark, f"{path}/gains/_SUCCESS"):
        return path
    features = list(features)
    dm = design_matrix(spark, source_dir, features)
    train = dm.filter(F.col("SAMPLE") == "TRAIN")
    folds = stratified_folds(train.select("SK_ID_CURR", "TARGET"), "SK_ID_CURR", "TARGET", k, seed)
    bins = learn_bins(train, features, categorical_features(dm, features), settings.max_bins)
    known = dm.filter(F.col("SAMPLE").isin("TRAIN", "OOS")).join(folds.select("SK_ID_CURR", F.col("fold").alias("own_fold")), "SK_ID_CURR", "left")
    rows = known.unionByName(test_matrix(spark, source_dir, features), allowMissingColumns=True)
    coded = materialize(with_codes(rows, bins).select("SK_ID_CURR", "TARGET", "SAMPLE", "own_fold", "x"))
    forests = gbt.fit_each(coded.filter(F.col("own_fold").isNotNull()), list(range(len(features))), {f: (settings, F.col("own_fold") != f) for f in range(k)})
    part = F.when(F.col("own_fold") == F.col("fold"), "valid").when(F.col("own_fold").isNotNull(), "train").when(F.col("SAMPLE") == "OOS", "oos").otherwise("test")
    every_fold = coded.withColumn("fold", F.explode(F.array(*[F.lit(f) for f in range(k)]))).withColumn("part", part)
    scored = gbt.score_codes(every_fold, forests, "fold").select("SK_ID_CURR", "fold", "part", "TARGET", "score")
    scored.write.mode("overwrite").parquet(f"{path}/predictions")
    gains = [(f, name, float(gain)) for f, forest in forests.items() for name, gain in zip(features, feature_gains(forest, len(features)))]
    spark.createDataFrame(gains, "fold int, feature string, gain double").write.mode("overwrite").parquet(f"{path}/gains")
    return path


def cv_predictions(spark, source_dir, **kw) -> DataFrame:
    return spark.read.parquet(f"{cross_validation(spark, source_dir, **kw)}/predictions")


def cv_gains(spark, source_dir, **kw) -> DataFrame:
    return spark.read.parquet(f"{cross_validation(spark, source_dir, **kw)}/gains")


def stored_default(spark, source_dir, settings=gbt.DEFAULT, features=SHORT_LIST):
    return load_model(spark, default_model(spark, source_dir, settings, features))
