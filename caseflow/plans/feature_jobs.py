"""Feature-table jobs: typed side inputs, the national daily feature table
and the profiles, fills and scalings computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import features as ft
from caseflow.operators import profile as pf
from caseflow.plans.linelist_jobs import clean_cases
from caseflow.sources import tables
from caseflow.sources.schemas import MOBILITY_MEASURES, SERIES_VALUES

# Days covered by the national feature table.
FEATURE_START, FEATURE_END = "2020-03-07", "2021-02-28"

# The 22 model features: every column but the date and the two case-count targets.
TARGETS = ("new_cases", "total_cases")
FEATURES = tuple(c for c in ft.FEATURE_TABLE_COLUMNS if c not in ("date",) + TARGETS)
NUMERIC_COLUMNS = ft.FEATURE_TABLE_COLUMNS[1:]


def indicators_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The home country's indicator figures, dates parsed, exact repeats once."""
    return ft.typed_indicators(tables.read_indicators(spark, base_dir))


def mobility_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mobility measures per region and day with parsed dates."""
    return ft.typed_mobility(tables.read_mobility(spark, base_dir))


def series_export_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The series export as typed daily rows."""
    return ft.typed_series(tables.read_series_export(spark, base_dir))


def build_feature_table(spark: SparkSession, base_dir: str, start: str = FEATURE_START,
                        end: str = FEATURE_END) -> DataFrame:
    """The national daily feature table, computed (not written)."""
    return ft.daily_feature_table(clean_cases(spark, base_dir),
                                  indicators_typed(spark, base_dir),
                                  mobility_typed(spark, base_dir), start, end)


def daily_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the national daily feature table and write it as CSV with a header."""
    table = build_feature_table(spark, base_dir)
    return tables.write_and_reload_delimited(table, tables.job_output_path(spark, base_dir, "daily_features"))


def forward_filled(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table with mobility gaps carried forward in date order."""
    return ft.forward_fill(build_feature_table(spark, base_dir), MOBILITY_MEASURES)


def model_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date, the 22 features (forward-filled, leading gaps 0) and the two targets."""
    return pf.fill_leading(forward_filled(spark, base_dir), MOBILITY_MEASURES)


def forward_filled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date and the six mobility measures after forward fill."""
    return forward_filled(spark, base_dir).select("date", *MOBILITY_MEASURES)


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each feature-table column holds a missing value, before and after fill."""
    table = build_feature_table(spark, base_dir)
    filled = ft.forward_fill(table, MOBILITY_MEASURES)
    cols = list(ft.FEATURE_TABLE_COLUMNS)
    before = pf.missing_flags(table, cols, "has_missing")
    after = pf.missing_flags(filled, cols, "after_fill")
    return before.join(after, "column_name").select("column_name", "has_missing", "after_fill")


def feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of every numeric column."""
    return pf.describe(build_feature_table(spark, base_dir), NUMERIC_COLUMNS)


def table_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and first and last date of the feature table and of each series."""
    table = build_feature_table(spark, base_dir)
    series = series_export_typed(spark, base_dir)
    feat = table.agg(F.lit("features").alias("name"), F.count(F.lit(1)).alias("n_rows"),
                     F.lit(len(table.columns)).alias("n_columns"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    per_series = series.groupBy(F.col("series_key").alias("name")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.lit(len(series.columns)).alias("n_columns"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return feat.unionByName(per_series)


def feature_long_form(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature table as one row per day and variable."""
    return pf.long_form(build_feature_table(spark, base_dir), ["date"], NUMERIC_COLUMNS)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns, strict lower triangle."""
    return pf.correlations(forward_filled(spark, base_dir), NUMERIC_COLUMNS)


def robust_scaled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 22 features scaled by median and inter-quartile range, in long form."""
    return pf.robust_scale(model_features(spark, base_dir), ["date"], FEATURES)


def standard_scaled_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' seven columns standardised, with centre and scale kept."""
    series = series_export_typed(spark, base_dir)
    return pf.standard_scale(series, ["date"], SERIES_VALUES, by=["series_key"])
