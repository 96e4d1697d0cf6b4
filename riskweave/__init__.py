"""riskweave: credit-risk feature engineering, default modelling and model validation on Spark.

Subpackages:
  sources    declared input schemas, typed reads, quarantine of keyless rows, CSV/Parquet sinks
  functions  column expressions (safe ratios, sentinels, clipping, age in years, stand-in score)
  operators  generic DataFrame operators (spec aggregation, skew-safe recency numbering,
             distributed prefix sums, ranking metrics, bootstrap, quantile bins, folds)
  plans      the credit jobs: cleaning, feature blocks, the feature table, score reports
  models     gradient-boosted default model: fitting, storage, cross-validation, selection,
             tuning, tree attributions
  streaming  incremental upkeep of the payment features as payment rows stream in
"""

__version__ = "0.1.0"
