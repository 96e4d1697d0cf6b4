"""Ranking and calibration metrics of a (label, score) table, per group.

Every metric is exact: scores are collapsed to distinct values with their positive and
negative counts (a partial aggregate), and the counts of lower-scored rows come from the
bucketed prefix sums of ``operators.ranking``. Nothing is binned or sampled.

  roc_auc            P(random positive scores above random negative), ties count one half
  average_precision  sum over distinct thresholds t, high to low, of delta-recall * precision
  curves             one point per distinct score: tpr, fpr, precision, recall at score >= t
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.ranking import DEFAULT_BUCKETS, prefix_sums, score_buckets


def score_steps(
    df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label", buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Per group and distinct score: pos, neg, pos/neg strictly below, and group totals P, N."""
    g = list(groups)
    steps = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(*g, score).agg(
        F.count_if(F.col(label) == 1).cast("bigint").alias("pos"),
        F.count_if(F.col(label) != 1).cast("bigint").alias("neg"),
    )
    return ranked_steps(steps, g, score, buckets)


def ranked_steps(steps: DataFrame, groups: Sequence[str], score: str = "score", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add the counts below each score and the group totals to distinct scores with ``pos`` and ``neg``."""
    g = list(groups)
    ranked = prefix_sums(score_buckets(steps, g, score, buckets), g, "_bucket", [score], ["pos", "neg"])
    totals = steps.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ranked.join(F.broadcast(totals), g, "inner").drop("_bucket")


def auc_and_ap(steps: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group: n, positives, roc_auc and average_precision from ``score_steps``."""
    pos, neg = F.col("pos"), F.col("neg")
    pos_ge = F.col("P") - F.col("pos_before")
    neg_ge = F.col("N") - F.col("neg_before")
    auc_term = pos * (F.col("neg_before") + neg * 0.5)
    ap_term = F.try_divide(pos.cast("double"), F.col("P").cast("double")) * F.try_divide(
        pos_ge.cast("double"), (pos_ge + neg_ge).cast("double")
    )
    agg = steps.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(auc_term).alias("_auc"), F.sum(ap_term).alias("_ap")
    )
    both = F.col("P") * F.col("N") > 0
    return agg.select(
        *groups,
        (F.col("P") + F.col("N")).cast("bigint").alias("n"),
        F.col("P").cast("bigint").alias("positives"),
        F.when(both, F.col("_auc") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"),
    )


def curve_points(steps: DataFrame, groups: Sequence[str], score: str = "score") -> DataFrame:
    """Per group and distinct score: tpr, fpr, precision, recall at score >= threshold."""
    pos_ge = (F.col("P") - F.col("pos_before")).cast("double")
    neg_ge = (F.col("N") - F.col("neg_before")).cast("double")
    return steps.select(
        *groups,
        F.col(score).cast("double").alias("threshold"),
        F.try_divide(neg_ge, F.col("N").cast("double")).alias("fpr"),
        F.try_divide(pos_ge, F.col("P").cast("double")).alias("tpr"),
        F.try_divide(pos_ge, pos_ge + neg_ge).alias("precision"),
        F.try_divide(pos_ge, F.col("P").cast("double")).alias("recall"),
        "P",
        "N",
    )


def roc_auc_by(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    return auc_and_ap(score_steps(df, groups, score, label), groups)


def calibration_bin(score: str = "score"):
    """Five equal-width right-closed bins on [0, 1]; 0 falls in the first bin."""
    s = F.col(score)
    return (
        F.when(s <= 0.2, 0).when(s <= 0.4, 1).when(s <= 0.6, 2).when(s <= 0.8, 3).otherwise(4).cast("int")
    )


def calibration_table(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return (
        df.filter(F.col(score).isNotNull())
        .groupBy(calibration_bin(score).alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg(F.col(label).cast("double")).alias("fraction_positive"),
        )
    )


def density_bin(score: str = "score", bins: int = 20):
    """Bin i holds [i/bins, (i+1)/bins); the last bin also holds 1."""
    return F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
