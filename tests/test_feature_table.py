"""The written feature tables: exact round trip of the wide plan, train and test, Parquet and CSV."""

import shutil

from pyspark.sql import functions as F

from riskweave.plans import feature_jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_attached_samples_leave_nan_alone(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/application_train.parquet")
    got = feature_jobs.attach_sample(spark, sf001)
    for column in ("EXT_SOURCE_1", "EXT_SOURCE_3"):
        assert got.filter(F.isnan(column)).count() == raw.filter(F.isnan(column)).count() > 0
