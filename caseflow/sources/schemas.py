"""Declared schemas of the raw inputs and of the tables the jobs write.

Nothing is inferred: a reader that meets a column of another type fails
instead of silently producing a different table.
"""

from pyspark.sql import types as T

CASE_REPORTS = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("reported_on", T.DateType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("diagnosed_on", T.DateType()),
    T.StructField("died_on", T.DateType()),
    T.StructField("recovered_on", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("care_location", T.StringType()),
    T.StructField("recovery_type", T.StringType()),
    T.StructField("contagion_source", T.StringType()),
    T.StructField("condition", T.StringType()),
])

INDICATOR_MEASURES = ("stringency_index", "total_tests", "new_tests", "new_deaths",
                      "total_deaths", "new_cases", "total_cases")

INDICATORS = T.StructType([
    T.StructField("location_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("stringency_index", T.DoubleType()),
    T.StructField("total_tests", T.LongType()),
    T.StructField("new_tests", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_cases", T.LongType()),
])

# The six community-mobility measures, in file order.
MOBILITY_MEASURES = (
    "retail_and_recreation_percent_change_from_baseline",
    "grocery_and_pharmacy_percent_change_from_baseline",
    "parks_percent_change_from_baseline",
    "transit_stations_percent_change_from_baseline",
    "workplaces_percent_change_from_baseline",
    "residential_percent_change_from_baseline",
)

MOBILITY = T.StructType(
    [T.StructField("country_code", T.StringType()),
     T.StructField("country", T.StringType()),
     T.StructField("sub_region", T.StringType()),
     T.StructField("date_text", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MOBILITY_MEASURES])

SERIES_VALUES = tuple(f"v{i}" for i in range(1, 8))

SERIES_EXPORT = T.StructType(
    [T.StructField("series_key", T.StringType()),
     T.StructField("date_text", T.StringType())]
    + [T.StructField(v, T.StringType()) for v in SERIES_VALUES])

CLEAN_CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("diagnosed_on", T.DateType()),
    T.StructField("died_on", T.DateType()),
    T.StructField("recovered_on", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("care_location", T.StringType()),
    T.StructField("recovery_type", T.StringType()),
    T.StructField("contagion_source", T.StringType()),
    T.StructField("condition", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_deceased", T.IntegerType()),
    T.StructField("is_recovered", T.IntegerType()),
    T.StructField("is_active", T.IntegerType()),
    T.StructField("one", T.IntegerType()),
])

SERIES_ACTUALS = T.StructType([
    T.StructField("series_key", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.LongType()),
])
