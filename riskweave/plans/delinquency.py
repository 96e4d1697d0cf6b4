"""How delinquency develops: roll rates of bureau credits and the late share of earlier loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.sources.reader import load_sources


def roll_rates(balance: DataFrame) -> DataFrame:
    """Moves between the statuses of neighbouring months, and their share of all moves out of a status.

    Copies of one credit's month count once, and a missing month makes no move. Copies are
    dropped before the window, so a credit brings at most one row per month to a task.
    """
    months = balance.groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(F.min("STATUS").alias("from_status"))
    in_time = Window.partitionBy("SK_ID_BUREAU").orderBy("MONTHS_BALANCE")
    moves = months.select(
        "MONTHS_BALANCE", "from_status",
        F.lead("MONTHS_BALANCE").over(in_time).alias("next_month"), F.lead("from_status").over(in_time).alias("to_status"),
    ).filter(F.col("next_month") == F.col("MONTHS_BALANCE") + 1)
    counted = moves.groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("from_status")))


def delinquency_curve(previous: DataFrame, payments: DataFrame, late_days: int = 30) -> DataFrame:
    """Per contract type and instalment number: loans that got so far, and those ever late by then.

    A loan is late from its first instalment paid ``late_days`` or more after its due date; an
    unpaid one counts as on time. Payments collapse to one row per loan, which lists its
    different instalment numbers, so that repeated rows change nothing.
    """
    number = F.col("NUM_INSTALMENT_NUMBER")
    days_late = F.greatest(F.coalesce(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT"), F.lit(0)), F.lit(0))
    loans = payments.groupBy("SK_ID_PREV").agg(
        F.max(number).alias("last"), F.min(F.when(days_late >= late_days, number)).alias("first_late"),
        F.collect_set(number).alias("numbers"),
    )
    typed = previous.select("SK_ID_PREV", "NAME_CONTRACT_TYPE").join(loans, "SK_ID_PREV")
    each = typed.select("NAME_CONTRACT_TYPE", "last", "first_late", F.explode("numbers").alias("NUM_INSTALMENT_NUMBER"))
    is_last = number == F.col("last")
    counts = each.groupBy("NAME_CONTRACT_TYPE", "NUM_INSTALMENT_NUMBER").agg(
        F.count_if(is_last).alias("ended"), F.count_if(is_last & F.col("first_late").isNotNull()).alias("late_ended"),
        F.count_if(number == F.col("first_late")).alias("turned_late"),
    )
    # One row per type and instalment number is left for the running sums.
    by_number = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("NUM_INSTALMENT_NUMBER")
    so_far, before = by_number.rowsBetween(Window.unboundedPreceding, 0), by_number.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_number.rowsBetween(0, Window.unboundedFollowing)
    n_late = F.sum("turned_late").over(so_far) - F.coalesce(F.sum("late_ended").over(before), F.lit(0))
    return counts.select(
        "NAME_CONTRACT_TYPE", "NUM_INSTALMENT_NUMBER", F.sum("ended").over(from_here).alias("n_loans"), n_late.alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_loans"))


def bureau_roll_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-month roll rates of all bureau credits."""
    return roll_rates(load_sources(spark, source_dir).bureau_balance)


def loan_delinquency_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of earlier loans that were ever 30 days late, by contract type and instalment number."""
    src = load_sources(spark, source_dir)
    return delinquency_curve(src.previous_application, src.installments_payments)
