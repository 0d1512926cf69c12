"""Checks of the raw line list, daily counts corrected for late reports, and
how cases end and follow mobility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.linelist import clean_line_list, distinct_reports
from caseflow.operators.reports import lagged_correlations, outcome_curves
from caseflow.plans.feature_jobs import mobility_typed
from caseflow.plans.linelist_jobs import DISTRICT_RECODES, clean_cases, regional_calendar_panel
from caseflow.sources import tables
from caseflow.sources.schemas import MOBILITY_MEASURES

OLDEST_AGE = 112
AS_OF = "2021-02-28"
OBSERVED_UNTIL = "2021-03-15"
LONGEST_LAG = 30


def with_broken_rules(raw: DataFrame) -> DataFrame:
    """Distinct rows of the line list with ``reasons``, the names of the rules they break.

    A rule that compares a missing value is not broken. All rows of a case
    number that is reported in different ways are in conflict.
    """
    rules = {
        "age_out_of_range": (F.col("age") < 0) | (F.col("age") > OLDEST_AGE),
        "conflicting_reports": F.count(F.lit(1)).over(Window.partitionBy("case_id")) > 1,
        "death_before_diagnosis": F.col("died_on") < F.col("diagnosed_on"),
        "no_diagnosis_date": F.col("diagnosed_on").isNull(),
        "recovery_before_diagnosis": F.col("recovered_on") < F.col("diagnosed_on"),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in sorted(rules.items())]))
    return distinct_reports(raw).withColumn("reasons", broken)


def line_list_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write accepted cases, cleaned, and the others with their reasons; return the others.

    The checked reports are written first, so that the line list is shuffled
    once for both tables.
    """
    checked = tables.write_and_reload_parquet(
        with_broken_rules(tables.read_case_reports(spark, base_dir)).drop("loaded_at"),
        tables.job_output_path(spark, base_dir, "cases_checked"))
    accepted = checked.where(F.size("reasons") == 0)
    clean_line_list(accepted, DISTRICT_RECODES, dedupe=False).write.mode("overwrite").parquet(
        tables.job_output_path(spark, base_dir, "cases_accepted"))
    aside = checked.where(F.size("reasons") > 0).select(
        "case_id", "reported_on", "diagnosed_on", "died_on", "recovered_on", "age", "reasons")
    return tables.write_and_reload_parquet(
        aside, tables.job_output_path(spark, base_dir, "cases_quarantined"))


def nowcast(raw: DataFrame, as_of: str) -> DataFrame:
    """Reported cases per diagnosis day and how many to expect once all reports are in.

    Uses only what was known on ``as_of``. For each delay in days, the growth
    factor compares the cases reported by then with those reported a day
    earlier, over all diagnosis days old enough. A day's count is multiplied by
    the factors of the delays still ahead of it.
    """
    today = F.lit(as_of).cast("date")
    known = distinct_reports(raw).where((F.col("reported_on") <= today) & (F.col("diagnosed_on") <= today))
    counts = known.groupBy(
        F.col("diagnosed_on").alias("date"),
        F.greatest(F.date_diff("reported_on", "diagnosed_on"), F.lit(0)).alias("delay")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # A count is part of the base of each delay from the next one up to the day's age.
    steps = F.array(F.struct((F.col("delay") + 1).alias("d"), F.col("n").alias("base"),
                             F.lit(0).alias("new")),
                    F.struct((F.date_diff(today, "date") + 1).alias("d"), (-F.col("n")).alias("base"),
                             F.lit(0).alias("new")),
                    F.struct(F.col("delay").alias("d"), F.lit(0).alias("base"), F.col("n").alias("new")))
    changes = counts.select(F.inline(steps)).groupBy("d").agg(
        F.sum("base").alias("base"), F.sum("new").alias("new"))
    days = counts.agg(F.max("delay").alias("last")).where("last > 0") \
        .select(F.explode(F.sequence(F.lit(1), "last")).alias("d"))
    base = F.sum("base").over(Window.orderBy("d"))
    factors = changes.withColumn("base", base).where(F.col("base") > 0).select(
        "d", (1 + F.col("new") / F.col("base")).alias("factor"))
    ahead = days.join(factors, "d", "left").select("d", F.product(F.coalesce("factor", F.lit(1.0)))
                                                   .over(Window.orderBy(F.desc("d"))).alias("growth"))
    reported = counts.groupBy("date").agg(F.sum("n").alias("reported")) \
        .withColumn("d", F.date_diff(today, "date") + 1)
    expected = F.col("reported") * F.coalesce("growth", F.lit(1.0))
    return reported.join(ahead, "d", "left").select(
        "date", "reported", expected.alias("expected"),
        (F.col("reported") / expected).alias("completeness"))


def daily_case_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily cases as known on the last day of February 2021, corrected for late reports."""
    return nowcast(tables.read_case_reports(spark, base_dir), AS_OF)


def case_outcome_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of having died or recovered by each day since diagnosis, per age band."""
    return outcome_curves(clean_cases(spark, base_dir), OBSERVED_UNTIL)


def mobility_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each mobility measure goes with a department's cases up to 30 days later."""
    return lagged_correlations(mobility_typed(spark, base_dir),
                               regional_calendar_panel(spark, base_dir), MOBILITY_MEASURES, LONGEST_LAG)
