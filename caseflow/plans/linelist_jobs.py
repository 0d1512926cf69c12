"""Line-list jobs: clean the case table and derive the daily, cumulative,
regional and demographic reports from it.

Each job takes a session and the folder that holds the input tables and
returns a DataFrame; jobs that publish a table write it first and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators import linelist as ll
from caseflow.operators import reports as rp
from caseflow.sources import tables

# District values folded into the department they belong to.
DISTRICT_RECODES = {
    "PUERTO CORAL D.T.": "COSTA NORTE",
    "BAHÍA LUNA D.T.": "ISLAS DEL SOL",
    "CERRO AZUL D.E.": "ALTAMIRA",
    "LAGUNA VERDE D.T.": "ESMERALDA",
}

# Last diagnosis day the reports cover, and the first day of the regional calendar.
REPORT_END = "2021-02-28"
CALENDAR_START = "2020-03-02"

# Department size tiers compared in the regional reports: the four largest, the next ten.
DEPARTMENT_TIERS = (
    ("VILLA SOLANA D.C.", "ALTAMIRA", "CAÑAVERAL", "VALLE DEL RÍO"),
    ("ESMERALDA", "COSTA NORTE", "SIERRA CLARA", "LLANO ORIENTAL", "BRISAS", "MONTE ALEGRE",
     "PALMARES", "TIERRA FRÍA", "SAN JOAQUÍN", "LAS GARZAS"),
)

# Care locations reported in the care-location share.
CARE_LOCATIONS = ("CASA", "HOSPITAL", "HOSPITAL UCI")


def clean_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned case table of the line list in ``base_dir``."""
    return ll.clean_line_list(tables.read_case_reports(spark, base_dir), DISTRICT_RECODES)


def line_list_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the raw line list, clean it and write the case table as Parquet.

    Returns the written table.
    """
    cases = clean_cases(spark, base_dir)
    path = tables.job_output_path(spark, base_dir, "cases")
    return tables.write_and_reload_parquet(cases, path)


def daily_panel(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Per diagnosis day: cases opened, recovered and died that day, and active cases."""
    return ll.daily_panel(clean_cases(spark, base_dir), end)


def daily_flow(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Daily national counts of diagnoses, recoveries and deaths, each on its own date."""
    return ll.daily_flows(clean_cases(spark, base_dir), end=end).select("kind", "date", "n")


def daily_flow_by_department(spark: SparkSession, base_dir: str,
                             end: str = REPORT_END) -> DataFrame:
    """Daily diagnoses, recoveries and deaths per department, each on its own date."""
    return ll.daily_flows(clean_cases(spark, base_dir), ["department"], end) \
        .select("department", "kind", "date", "n")


def active_series(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Open cases per day on both spines: diagnosis days and the full calendar."""
    cases = clean_cases(spark, base_dir)
    inflow = rp.active_series(cases, end, "inflow").select(F.lit("inflow").alias("spine"), "*")
    full = rp.active_series(cases, end, "calendar").select(F.lit("calendar").alias("spine"), "*")
    return inflow.unionByName(full)


def active_series_by_department(spark: SparkSession, base_dir: str,
                                end: str = REPORT_END) -> DataFrame:
    """Open cases per department on each of that department's diagnosis days."""
    return rp.active_series(clean_cases(spark, base_dir), end, "inflow", ["department"])


def cumulative_panel(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Year-to-date cases, recoveries and deaths per diagnosis day, with active cases."""
    return rp.cumulative_panel(clean_cases(spark, base_dir), end)


def cumulative_panel_by_department(spark: SparkSession, base_dir: str,
                                   end: str = REPORT_END) -> DataFrame:
    """Year-to-date totals per department and diagnosis day, with active cases."""
    return rp.cumulative_panel(clean_cases(spark, base_dir), end, ["department"])


def regional_panel(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Per department and diagnosis day: cases opened, recovered and died that day."""
    return ll.daily_panel(clean_cases(spark, base_dir), end, ["department"], with_active=False)


def regional_calendar_panel(spark: SparkSession, base_dir: str, start: str = CALENDAR_START,
                            end: str = REPORT_END) -> DataFrame:
    """Zero-filled daily counts per department on the full calendar."""
    return rp.calendar_panel(clean_cases(spark, base_dir), start, end, ["department"])


def tier_panel(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Regional panel rows with a department size tier; rows without department drop."""
    panel = regional_panel(spark, base_dir, end).where(F.col("department").isNotNull())
    tier = rp.tier_of("department", DEPARTMENT_TIERS, len(DEPARTMENT_TIERS) + 1)
    return panel.select(tier.alias("tier"), "department", "date", "cases", "recoveries", "deaths")


def monthly_rates(spark: SparkSession, base_dir: str, end: str = REPORT_END) -> DataFrame:
    """Monthly mortality and recovery rates from the daily panel."""
    return rp.monthly_rates(daily_panel(spark, base_dir, end))


def department_monthly_rates(spark: SparkSession, base_dir: str,
                             end: str = REPORT_END) -> DataFrame:
    """Monthly mortality and recovery rates per department, from the regional panel.

    Ratios of the month's sums per department, so departments of very
    different size can be compared month by month.
    """
    return rp.monthly_rates(regional_panel(spark, base_dir, end), by=["department"])


def geo_status_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the map table (cases per department, municipality and status) as CSV."""
    table = rp.geo_status(clean_cases(spark, base_dir))
    return tables.write_and_reload_delimited(table, tables.job_output_path(spark, base_dir, "geo_status"))


def age_sex_pyramid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per cohort, sex and single year of age, males negated, with a label."""
    return rp.pyramid(clean_cases(spark, base_dir))


def cohort_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort and sex: count, share, mean and most frequent age."""
    return rp.cohort_profile(clean_cases(spark, base_dir))


def care_location_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases at home, in hospital and in intensive care, with their shares."""
    return rp.category_share(clean_cases(spark, base_dir), "care_location", CARE_LOCATIONS)


def recovery_type_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per recovery type with their shares, missing types left out."""
    return rp.category_share(clean_cases(spark, base_dir), "recovery_type")


def daily_age_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosed cases per day by age band, one column per band."""
    return rp.age_band_counts(clean_cases(spark, base_dir))


def daily_sex_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosed cases per day by sex, with a column for unknown sex."""
    return rp.sex_counts(clean_cases(spark, base_dir))
