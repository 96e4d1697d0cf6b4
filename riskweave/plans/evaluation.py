"""Score validation reports: ranking quality, calibration, bootstrap tests and back-tests.

The report builders take any table of labelled scores, so the same code validates the fixed
stand-in score (``stand_in_scores``) and the fitted default model's PD.
Rows are tagged ALL (every training application), TRAIN and OOS (by the markup table;
untagged rows count only in ALL).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.columns import smoothed_ratio, stand_in_score
from riskweave.operators import metrics
from riskweave.operators.bootstrap import bootstrap_means, percentile_interval
from riskweave.operators.folds import stratified_folds as assign_folds
from riskweave.operators.quantiles import approximate_edges, exact_edges, right_closed_bin
from riskweave.sources.reader import load_sources

SAMPLES = ("ALL", "TRAIN", "OOS")
AGE_LABELS = ("SENIOR", "ADULT", "YOUNG ADULT")
TERCILES = (1 / 3, 2 / 3)
MAX_TERM_BIN = 40
BOOTSTRAP_SEED = 42


def training_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training applications with their sample tag and the columns the reports use."""
    src = load_sources(spark, source_dir)
    tags = src.train_markup.select("SK_ID_CURR", "SAMPLE")
    return src.application_train.join(tags, "SK_ID_CURR", "left")


def stand_in_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """(SK_ID_CURR, TARGET, SAMPLE, DAYS_BIRTH, AMT_CREDIT, AMT_ANNUITY, PD) with the stand-in PD."""
    return training_rows(spark, source_dir).select(
        "SK_ID_CURR", "TARGET", "SAMPLE", "DAYS_BIRTH", "AMT_CREDIT", "AMT_ANNUITY", stand_in_score().alias("PD")
    )


def by_sample(df: DataFrame) -> DataFrame:
    """Each row once under ALL and once more under its own tag when it is TRAIN or OOS."""
    tag = F.when(F.col("SAMPLE").isin("TRAIN", "OOS"), F.col("SAMPLE"))
    return df.withColumn("SAMPLE", F.explode(F.array_compact(F.array(F.lit("ALL"), tag))))


def _sample_domain(spark: SparkSession) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SAMPLES])).alias("SAMPLE"))


def _every_sample(spark: SparkSession, result: DataFrame, fill: dict) -> DataFrame:
    out = _sample_domain(spark).join(F.broadcast(result), "SAMPLE", "left")
    return out.select("SAMPLE", *[F.coalesce(F.col(c), F.lit(v)).alias(c) if v is not None else F.col(c) for c, v in fill.items()])


def ranking_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    spark = scored.sparkSession
    steps = metrics.score_steps(by_sample(scored), ["SAMPLE"], score, label)
    res = metrics.auc_and_ap(steps, ["SAMPLE"])
    return _every_sample(spark, res, {"n": 0, "positives": 0, "roc_auc": None, "average_precision": None})


def roc_auc_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    return ranking_report(scored, score, label).select("SAMPLE", "n", "positives", "roc_auc")


def average_precision_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    return ranking_report(scored, score, label).select("SAMPLE", "n", "positives", "average_precision")


def roc_curve_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    pts = metrics.curve_points(metrics.score_steps(by_sample(scored), ["SAMPLE"], score, label), ["SAMPLE"], score)
    return pts.filter((F.col("P") > 0) & (F.col("N") > 0)).select("SAMPLE", "threshold", "fpr", "tpr")


def pr_curve_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    pts = metrics.curve_points(metrics.score_steps(by_sample(scored), ["SAMPLE"], score, label), ["SAMPLE"], score)
    return pts.filter(F.col("P") > 0).select("SAMPLE", "threshold", "precision", "recall")


def brier_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    res = by_sample(scored).groupBy("SAMPLE").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier")
    )
    return _every_sample(scored.sparkSession, res, {"n": 0, "brier": None})


def default_rate_report(rows: DataFrame, label: str = "TARGET") -> DataFrame:
    res = by_sample(rows).groupBy("SAMPLE").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).cast("bigint").alias("defaults")
    )
    res = res.withColumn("default_rate", F.try_divide(F.col("defaults").cast("double"), F.col("n").cast("double")))
    return _every_sample(rows.sparkSession, res, {"n": 0, "defaults": 0, "default_rate": None})


def calibration_report(scored: DataFrame, score: str = "PD", label: str = "TARGET") -> DataFrame:
    oos = scored.filter(F.col("SAMPLE") == "OOS")
    return metrics.calibration_table(oos, score, label).select("bin", "n", "mean_score", "fraction_positive")


def density_report(scored: DataFrame, score: str = "PD", label: str = "TARGET", bins: int = 20) -> DataFrame:
    """Per class present, every bin of width 1/bins with its count and unit-area density."""
    oos = scored.filter((F.col("SAMPLE") == "OOS") & F.col(score).isNotNull() & F.col(label).isNotNull())
    b = metrics.density_bin(score, bins)
    wide = oos.groupBy(label).agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(b == i).alias(f"b{i}") for i in range(bins)])
    long = wide.unpivot([label, "_total"], [f"b{i}" for i in range(bins)], "_bin", "n")
    width = 1.0 / bins
    bin_no = F.substring(F.col("_bin"), 2, 3).cast("int")
    return long.select(
        F.col(label).cast("bigint").alias(label),
        bin_no.alias("bin"),
        (bin_no.cast("double") / bins).alias("bin_lower"),
        ((bin_no + 1).cast("double") / bins).alias("bin_upper"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / (F.col("_total") * F.lit(width))).alias("density"),
    )


def bootstrap_difference_report(
    scored: DataFrame,
    levels=(95, 99),
    replicates: int = 10_000,
    seed: int = BOOTSTRAP_SEED,
    samples=SAMPLES,
    score: str = "PD",
    label: str = "TARGET",
) -> DataFrame:
    """Mean score minus default rate per sample, with bootstrap percentile intervals.

    Score and label are resampled independently; one replicate set serves every level.
    """
    rows = by_sample(scored).filter(F.col("SAMPLE").isin(*samples))
    observed = rows.groupBy("SAMPLE").agg((F.avg(score) - F.avg(F.col(label).cast("double"))).alias("observed_diff"))
    means = bootstrap_means(rows, "SAMPLE", [score, label], replicates, seed)
    diffs = means.select("SAMPLE", (F.col("mean_0") - F.col("mean_1")).alias("d"))
    qs = [q for lv in levels for q in percentile_interval(lv)]
    bounds = diffs.groupBy("SAMPLE").agg(F.percentile("d", qs).alias("_q"))
    per_level = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(int(lv)).alias("confidence_level"),
                    F.col("_q")[2 * i].alias("ci_lower"),
                    F.col("_q")[2 * i + 1].alias("ci_upper"),
                )
                for i, lv in enumerate(levels)
            ]
        )
    )
    out = observed.join(bounds, "SAMPLE", "inner").select("SAMPLE", "observed_diff", per_level.alias("_l"))
    return out.select(
        "SAMPLE",
        F.col("_l.confidence_level").alias("confidence_level"),
        "observed_diff",
        F.col("_l.ci_lower").alias("ci_lower"),
        F.col("_l.ci_upper").alias("ci_upper"),
        ((F.col("_l.ci_lower") > 0) | (F.col("_l.ci_upper") < 0)).alias("significant"),
    )


def age_tercile_column(training: DataFrame, scored_rows: DataFrame, column: str = "DAYS_BIRTH") -> DataFrame:
    """Add ``DAYS_BIRTH_BIN`` with edges cut over every training application."""
    e1, e2 = exact_edges(training, column, TERCILES)
    return scored_rows.withColumn("DAYS_BIRTH_BIN", right_closed_bin(F.col(column), [e1, e2], AGE_LABELS))


def term_bin_columns(df: DataFrame) -> DataFrame:
    term = smoothed_ratio("AMT_CREDIT", "AMT_ANNUITY")
    return df.withColumn("CRED_TERM", term).withColumn("CRED_TERM_BIN", F.floor(F.col("CRED_TERM")).cast("bigint"))


def segment_backtest_report(
    training: DataFrame, scored: DataFrame, replicates: int = 1_000, level: float = 99, seed: int = BOOTSTRAP_SEED,
    score: str = "PD", label: str = "TARGET",
) -> DataFrame:
    """OOS counts, default rate and mean PD per age tercile and whole loan term (< 40), with intervals."""
    rows = term_bin_columns(age_tercile_column(training, scored)).filter(F.col("SAMPLE") == "OOS")
    age = rows.filter(F.col("DAYS_BIRTH_BIN").isNotNull()).select(
        F.lit("AGE").alias("kind"), F.col("DAYS_BIRTH_BIN").alias("segment"), score, label
    )
    term = rows.filter(F.col("CRED_TERM_BIN") < MAX_TERM_BIN).select(
        F.lit("TERM").alias("kind"), F.col("CRED_TERM_BIN").cast("string").alias("segment"), score, label
    )
    seg = age.unionByName(term).withColumn("_g", F.concat_ws("\u0001", "kind", "segment"))
    exact = seg.groupBy("_g", "kind", "segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label).cast("double")).alias("default_rate"),
        F.avg(score).alias("mean_pd"),
    )
    lo, hi = percentile_interval(level)
    means = bootstrap_means(seg, "_g", [score, label], replicates, seed)
    bounds = means.groupBy("_g").agg(
        F.percentile("mean_1", [lo, hi]).alias("_r"), F.percentile("mean_0", [lo, hi]).alias("_p")
    )
    return exact.join(bounds, "_g", "inner").select(
        "kind", "segment", "n", "default_rate",
        F.col("_r")[0].alias("rate_lo"), F.col("_r")[1].alias("rate_hi"),
        "mean_pd",
        F.col("_p")[0].alias("pd_lo"), F.col("_p")[1].alias("pd_hi"),
    )


# ----- jobs over the stand-in score


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return roc_auc_report(stand_in_scores(spark, source_dir))


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_precision_report(stand_in_scores(spark, source_dir))


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return roc_curve_report(stand_in_scores(spark, source_dir))


def pr_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr_curve_report(stand_in_scores(spark, source_dir))


def brier_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return brier_report(stand_in_scores(spark, source_dir))


def default_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return default_rate_report(training_rows(spark, source_dir))


def calibration_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return calibration_report(stand_in_scores(spark, source_dir))


def score_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return density_report(stand_in_scores(spark, source_dir))


def bootstrap_mean_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    rep = bootstrap_difference_report(stand_in_scores(spark, source_dir), levels=(95,), samples=("ALL",))
    return rep.select("observed_diff", "ci_lower", "ci_upper", "significant", "confidence_level")


def bootstrap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return bootstrap_difference_report(stand_in_scores(spark, source_dir))


def age_terciles(spark: SparkSession, source_dir: str) -> DataFrame:
    train = load_sources(spark, source_dir).application_train
    return age_tercile_column(train, train.select("SK_ID_CURR", "DAYS_BIRTH"))


def approx_age_terciles(spark: SparkSession, source_dir: str) -> DataFrame:
    train = load_sources(spark, source_dir).application_train
    return approximate_edges(train, "DAYS_BIRTH", TERCILES).select("q", F.col("edge").cast("bigint").alias("edge"))


def loan_term_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    train = load_sources(spark, source_dir).application_train
    return term_bin_columns(train).select("SK_ID_CURR", "CRED_TERM", "CRED_TERM_BIN")


def segment_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    train = load_sources(spark, source_dir).application_train
    return segment_backtest_report(train, stand_in_scores(spark, source_dir))


def stratified_folds(spark: SparkSession, source_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    rows = training_rows(spark, source_dir).filter(F.col("SAMPLE") == "TRAIN").select("SK_ID_CURR", "TARGET")
    return assign_folds(rows, "SK_ID_CURR", "TARGET", k, seed)
