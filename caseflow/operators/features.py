"""Typed side inputs and the national daily feature table.

The side inputs (indicators, mobility, series export) are fixed-size daily
tables. The case counts come from one partial aggregate over the line list,
so only one row per day and partition crosses the shuffle; the joins that
follow are between day-sized tables, which the planner broadcasts by its own
size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import AGE_BANDS, age_band, clean_text, grouped_number, nan_to_null, parse_date
from caseflow.sources.schemas import INDICATOR_MEASURES, MOBILITY_MEASURES, SERIES_VALUES

DAY_MONTH_YEAR = ("d/M/yyyy",)
YEAR_MONTH_DAY = ("yyyy-M-d",)


def typed_indicators(raw: DataFrame, location_code: str = "HOM") -> DataFrame:
    """One country's indicator rows with parsed dates; exact repeats count once.

    Text that is not a day/month/year date gives a null date and the row is
    kept. NaN in the stringency index becomes null; nothing is invented for
    missing days.
    """
    rows = raw.where(F.col("location_code") == location_code).dropDuplicates()
    return rows.select(
        parse_date("date_text", DAY_MONTH_YEAR).alias("date"),
        "population",
        nan_to_null("stringency_index").alias("stringency_index"),
        *INDICATOR_MEASURES[1:],
    )


def typed_mobility(raw: DataFrame) -> DataFrame:
    """Mobility rows with a cleaned region (null for national rows) and parsed dates."""
    return raw.select(
        clean_text("sub_region").alias("region"),
        parse_date("date_text", DAY_MONTH_YEAR).alias("date"),
        *[nan_to_null(m).alias(m) for m in MOBILITY_MEASURES],
    )


def typed_series(raw: DataFrame) -> DataFrame:
    """Series export rows with ISO dates and comma-grouped numbers read as doubles."""
    return raw.select(
        "series_key",
        parse_date("date_text", YEAR_MONTH_DAY).alias("date"),
        *[grouped_number(v).alias(v) for v in SERIES_VALUES],
    )


CASE_FEATURES = ("recoveries", "deaths", "sex_f", "sex_m") + tuple(n for _, n in AGE_BANDS)
FEATURE_TABLE_COLUMNS = ("date",) + INDICATOR_MEASURES + CASE_FEATURES + ("susceptible",) \
    + MOBILITY_MEASURES


def case_features(cases: DataFrame, start: str, end: str) -> DataFrame:
    """Per day: recoveries and deaths by date (whatever the status), and
    diagnoses by sex and age band, from one exploded partial aggregate."""
    events = F.inline(F.array(
        F.struct(F.lit("R").alias("kind"), F.col("recovered_on").alias("date"),
                 F.lit(None).cast("string").alias("sex"), F.lit(None).cast("string").alias("band")),
        F.struct(F.lit("D").alias("kind"), F.col("died_on").alias("date"),
                 F.lit(None).cast("string").alias("sex"), F.lit(None).cast("string").alias("band")),
        F.struct(F.lit("C").alias("kind"), F.col("diagnosed_on").alias("date"),
                 F.col("sex").alias("sex"), age_band("age").alias("band")),
    ))
    rows = cases.select(events).where(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1)))

    return rows.groupBy("date").agg(
        count_if(F.col("kind") == "R").alias("recoveries"),
        count_if(F.col("kind") == "D").alias("deaths"),
        count_if((F.col("kind") == "C") & (F.col("sex") == "F")).alias("sex_f"),
        count_if((F.col("kind") == "C") & (F.col("sex") == "M")).alias("sex_m"),
        *[count_if((F.col("kind") == "C") & (F.col("band") == name)).alias(name)
          for _, name in AGE_BANDS],
    )


def remaining(total, used):
    """Susceptible pool: ``total - used``, or ``total`` when ``used`` is null."""
    return F.coalesce(total - used, total)


def daily_feature_table(cases: DataFrame, indicators: DataFrame, mobility: DataFrame,
                        start: str, end: str) -> DataFrame:
    """The national daily feature table, one row per indicator day in [start, end].

    A day reported in several differing indicator rows (a revision, or a copy
    with a measure missing) becomes one row holding, per measure, the largest
    value reported for that day; nulls are ignored, so a gap in one copy is
    filled from another. Indicator measures, recoveries, deaths, sex and
    age-band counts and the susceptible pool are zero-filled (null and NaN);
    the national mobility measures, merged in the same way, are attached last
    and stay null on days without a row.
    """
    spine = indicators.where(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))) \
        .groupBy("date").agg(*[F.max(c).alias(c) for c in ("population", *INDICATOR_MEASURES)])
    counts = case_features(cases, start, end)
    base = spine.join(counts, "date", "left").withColumn(
        "susceptible", remaining(F.col("population"), F.col("total_cases")))
    filled = base.select(
        "date",
        *[F.coalesce(nan_to_null(c) if c == "stringency_index" else F.col(c),
                     F.lit(0)).cast(base.schema[c].dataType).alias(c)
          for c in INDICATOR_MEASURES + CASE_FEATURES + ("susceptible",)])
    national = mobility.where(F.col("region").isNull()) \
        .groupBy("date").agg(*[F.max(c).alias(c) for c in MOBILITY_MEASURES])
    return filled.join(national, "date", "left").select(*FEATURE_TABLE_COLUMNS)


def forward_fill(df: DataFrame, cols: Sequence[str], order: str = "date",
                 by: Sequence[str] = ()) -> DataFrame:
    """Replace null or NaN by the latest earlier valid value in ``order`` within ``by``.

    Leading gaps stay null. NaN is turned into null first, since ``last``
    with ``ignorenulls`` would otherwise carry a NaN forward.
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(nan_to_null(c), ignorenulls=True).over(w) for c in cols})
