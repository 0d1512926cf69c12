"""Report operators over the cleaned case table and its daily panels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import AGE_BANDS, age_band, thousands_label
from caseflow.operators.linelist import (
    CASES,
    daily_counts,
    net_inflow,
    running_balance,
)


def running_total(df: DataFrame, cols: Sequence[str], order: str = "date",
                  by: Sequence[str] = (), reset: str | None = "year",
                  suffix: str = "_ytd") -> DataFrame:
    """Add running totals of ``cols`` in ``order`` within ``by``.

    With ``reset='year'`` the totals restart each calendar year; with
    ``None`` they never restart. Nulls add nothing.
    """
    keys = list(by) + ([F.year(order)] if reset == "year" else [])
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({f"{c}{suffix}": F.sum(c).over(w).cast("long") for c in cols})


def cumulative_panel(cases: DataFrame, end: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Year-to-date totals of cases, recoveries and deaths per diagnosis day, and active.

    Each kind's total runs over that kind's own dates and restarts every
    calendar year; on a diagnosis day where a kind has no event its total is
    null. ``active`` is the never-restarting balance of the daily panel.
    """
    counts = daily_counts(cases, by, end)
    totals = running_total(counts, ["cases", "recoveries", "deaths"], by=by)
    spine = F.col("cases").isNotNull()
    net = F.when(spine, net_inflow(F.col("cases"), F.col("recoveries"), F.col("deaths"))) \
        .otherwise(F.lit(0))
    out = running_balance(totals, net, by=by).where(spine)
    return out.select(
        *by,
        F.year("date").alias("year"), "date",
        F.col("cases_ytd"),
        F.when(F.col("recoveries").isNotNull(), F.col("recoveries_ytd")).alias("recoveries_ytd"),
        F.when(F.col("deaths").isNotNull(), F.col("deaths_ytd")).alias("deaths_ytd"),
        "active",
    )


def calendar(start: Column, end: Column) -> Column:
    """Every day from ``start`` to ``end`` inclusive, as an array to explode."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def active_series(cases: DataFrame, end: str, spine: str = "inflow",
                  by: Sequence[str] = ()) -> DataFrame:
    """Running number of open cases on each day of the chosen spine.

    ``inflow``: the distinct diagnosis days; events on other days are lost.
    ``calendar``: every day from the earliest diagnosis to ``end``.

    The calendar's first day is read from the daily counts themselves, so
    the line list is aggregated once and both sides of the join read the
    same exchange.
    """
    counts = daily_counts(cases, by, end)
    if spine == "inflow":
        days = counts.where(F.col("cases").isNotNull())
    elif spine == "calendar":
        first = counts.where(F.col("cases").isNotNull()).groupBy(*by) \
            .agg(F.min("date").alias("first_day"))
        grid = first.select(*by, F.explode(calendar(F.col("first_day"),
                                                    F.lit(end).cast("date"))).alias("date"))
        right = counts.select(*[F.col(k).alias(f"_count_{k}") for k in by],
                              F.col("date").alias("_count_date"),
                              "cases", "recoveries", "deaths")
        cond = [F.col(k).eqNullSafe(F.col(f"_count_{k}")) for k in by] + \
            [F.col("date") == F.col("_count_date")]
        days = grid.join(right, cond, "left").select(*by, "date", "cases", "recoveries", "deaths")
    else:
        raise ValueError(f"unknown spine {spine!r}")
    net = net_inflow(F.col("cases"), F.col("recoveries"), F.col("deaths"))
    return running_balance(days, net, by=by).select(*by, "date", "active")


def calendar_panel(cases: DataFrame, start: str, end: str, by: Sequence[str] = ()) -> DataFrame:
    """Zero-filled daily cases, recoveries and deaths on a full calendar.

    One row per key value seen in ``cases`` (null included) and day from
    ``start`` to ``end``. The grid is generated per key, not joined, and the
    counts are attached with a null-safe equi-join on (key, day).

    The key values and the counts come out of one aggregate (its null-dated
    rows are the keys), so the line list is scanned and shuffled once and
    both branches read the same exchange.
    """
    both = daily_counts(cases, by, end, with_keys=bool(by))
    counts = both.where(F.col("date") >= F.lit(start).cast("date")).select(
        *[F.col(k).alias(f"_count_{k}") for k in by], F.col("date").alias("_count_date"),
        "cases", "recoveries", "deaths")
    days = calendar(F.lit(start).cast("date"), F.lit(end).cast("date"))
    keys = both.where(F.col("date").isNull()).select(*by) if by \
        else cases.sparkSession.range(1).select()
    grid = keys.select(*by, F.explode(days).alias("date"))
    cond = [F.col(k).eqNullSafe(F.col(f"_count_{k}")) for k in by] + \
        [F.col("date") == F.col("_count_date")]
    joined = grid.join(counts, cond, "left")
    return joined.select(*by, "date",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("cases", "recoveries", "deaths")])


def tier_of(col: str, tiers: Sequence[Iterable[str]], other: int) -> Column:
    """Tier number of a key from hand-listed groups: 1 for the first list, and so on."""
    expr = None
    for i, members in enumerate(tiers, start=1):
        cond = F.col(col).isin(list(members))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return (expr.otherwise(F.lit(other)) if expr is not None else F.lit(other)).cast("int")


def monthly_rates(panel: DataFrame, exclude: Sequence[tuple[int, int]] = (),
                  digits: int = 4, by: Sequence[str] = ()) -> DataFrame:
    """Deaths and recoveries in a month over the cases diagnosed in that month.

    Sums skip nulls (0 when all are null); rates are rounded half to even and
    are null when the month has no cases. A rate can exceed 1. With ``by``,
    one row per key and month; a null key is a group of its own.
    """
    df = panel.withColumns({"year": F.year("date"), "month": F.month("date")})
    for y, m in exclude:
        df = df.where(~((F.col("year") == y) & (F.col("month") == m)))
    sums = df.groupBy(*by, "year", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
          for c in ("cases", "recoveries", "deaths")])
    return sums.select(
        *by, "year", "month", "cases", "recoveries", "deaths",
        F.bround(F.try_divide(F.col("deaths"), F.col("cases")), digits).alias("mortality"),
        F.bround(F.try_divide(F.col("recoveries"), F.col("cases")), digits).alias("recovery"),
    )


def geo_status(cases: DataFrame, levels: Sequence[str] = ("department", "municipality")) -> DataFrame:
    """Cases per place and status with the three status-flag sums and a total."""
    return cases.groupBy(*levels, "status").agg(
        F.sum("is_active").cast("long").alias("active"),
        F.sum("is_recovered").cast("long").alias("recovered"),
        F.sum("is_deceased").cast("long").alias("deceased"),
        F.count(F.lit(1)).alias("total"),
    )


# Cohort name and the condition on the lifecycle dates that selects it.
COHORTS = ("ALL", "DIED", "RECOVERED", "ACTIVE")


def cohort_rows(cases: DataFrame) -> DataFrame:
    """Tag each case with every cohort it belongs to (a case can be in several).

    Cohorts are date-based: died means a death date, recovered a recovery
    date, active neither.
    """
    died = F.col("died_on").isNotNull()
    rec = F.col("recovered_on").isNotNull()
    tags = F.filter(
        F.array(F.lit("ALL"),
                F.when(died, F.lit("DIED")),
                F.when(rec, F.lit("RECOVERED")),
                F.when(~died & ~rec, F.lit("ACTIVE"))),
        lambda x: x.isNotNull())
    return cases.select(F.explode(tags).alias("cohort"), "*")


def pyramid(cases: DataFrame, sign_key: str = "M") -> DataFrame:
    """Counts per cohort, sex and single year of age, with ``sign_key`` negated."""
    counts = cohort_rows(cases.select("died_on", "recovered_on", "sex", "age")) \
        .groupBy("cohort", "sex", "age").agg(F.count(F.lit(1)).alias("n"))
    signed = F.when(F.col("sex") == sign_key, -F.col("n")).otherwise(F.col("n"))
    return counts.select("cohort", "sex", "age", "n", signed.alias("signed_n"),
                         thousands_label("n").alias("label"))


def cohort_profile(cases: DataFrame) -> DataFrame:
    """Per cohort and sex: count, percentage share in the cohort, mean and modal age.

    The share is rounded half to even to one decimal. The mean skips null
    ages; the mode is the most frequent non-null age, the smallest on ties.
    """
    by_sex = cohort_rows(cases.select("died_on", "recovered_on", "sex", "age")) \
        .groupBy("cohort", "sex").agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("age").alias("mean_age"),
            F.mode("age", deterministic=True).alias("modal_age"))
    total = F.sum("n").over(Window.partitionBy("cohort"))
    return by_sex.select(
        "cohort", "sex", "n",
        F.bround(F.lit(100.0) * F.col("n") / total, 1).alias("share"),
        "mean_age", F.col("modal_age").cast("int").alias("modal_age"))


def category_share(cases: DataFrame, col: str, include: Sequence[str] | None = None,
                   digits: int = 1) -> DataFrame:
    """Count and percentage share of each value of ``col``.

    With ``include`` only the listed values are kept; otherwise every
    non-null value is. Shares are of the kept cases, rounded half to even.
    """
    kept = cases.where(F.col(col).isin(list(include)) if include is not None
                       else F.col(col).isNotNull())
    counts = kept.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.select(col, "n", F.bround(share, digits).alias("share"))


def band_pivot(cases: DataFrame, column: Column, values: Sequence[str],
               date: str = "diagnosed_on") -> DataFrame:
    """Count of cases per day and listed value of ``column``, one column per value.

    One row per distinct non-null ``date``. A cell with no case is null, not
    0. Written as one conditional aggregate rather than ``pivot``, so the
    plan is a single partial-then-final aggregation with no second pass.
    """
    rows = cases.where(F.col(date).isNotNull()).select(F.col(date).alias("date"),
                                                       column.alias("key"))
    return rows.groupBy("date").agg(
        *[F.sum(F.when(F.col("key") == v, F.lit(1))).cast("long").alias(v) for v in values])


def age_band_counts(cases: DataFrame) -> DataFrame:
    """Cases per diagnosis day by age band; null or negative ages count in no band."""
    names = [name for _, name in AGE_BANDS]
    return band_pivot(cases, age_band("age"), names)


def sex_counts(cases: DataFrame, labels: Mapping[str, str] | None = None) -> DataFrame:
    """Cases per diagnosis day by sex, with an explicit column for the rest."""
    labels = labels or {"F": "sex_f", "M": "sex_m"}
    key = F.coalesce(*[F.when(F.col("sex") == k, F.lit(v)) for k, v in labels.items()],
                     F.lit("sex_unknown"))
    return band_pivot(cases, key, [*labels.values(), "sex_unknown"])


def outcome_curves(cases: DataFrame, as_of: str) -> DataFrame:
    """Shares of cases that died, recovered or are still open by each day since diagnosis.

    Per age band, with cases that are open on ``as_of`` counted up to then
    only. A case ends with its death, else its recovery; a negative duration
    counts as 0. The windows run over one row per band and day.
    """
    ended = F.coalesce("died_on", "recovered_on", F.lit(as_of).cast("date"))
    died = F.col("died_on").isNotNull()
    counts = cases.where(F.col("diagnosed_on").isNotNull()).groupBy(
        age_band("age").alias("age_band"),
        F.greatest(F.date_diff(ended, "diagnosed_on"), F.lit(0)).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(died).alias("deaths"),
        F.count_if(~died & F.col("recovered_on").isNotNull()).alias("recoveries"))
    # Days without an end are filled in between one duration and the next.
    by_day = Window.partitionBy("age_band").orderBy("day")
    gap = F.sequence(F.coalesce(F.lag("day").over(by_day) + 1, F.lit(0)), F.col("day"))
    days = counts.withColumn("gap", gap).withColumn("last", F.col("day")) \
        .withColumn("day", F.explode("gap"))
    here = F.col("day") == F.col("last")
    filled = days.select("age_band", "day", *[F.when(here, F.col(c)).otherwise(0).alias(c)
                                              for c in ("n", "deaths", "recoveries")])
    risk = filled.withColumn("at_risk", F.sum("n").over(
        by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    stays = (F.col("at_risk") - F.col("deaths") - F.col("recoveries")) / F.col("at_risk")
    opened = risk.withColumn("open_share", F.product(stays).over(by_day))
    before = opened.withColumn("before", F.lag("open_share", 1, 1.0).over(by_day))

    def share(ends: str) -> Column:
        return F.sum(F.col("before") * F.col(ends) / F.col("at_risk")).over(by_day)

    return before.select("age_band", "day", "at_risk", share("deaths").alias("died_share"),
                         share("recoveries").alias("recovered_share"), "open_share")


def lagged_correlations(measures: DataFrame, panel: DataFrame, cols: Sequence[str],
                        max_lag: int) -> DataFrame:
    """Correlation of each measure with the cases 0 to ``max_lag`` days later, per department.

    ``measures`` has ``region`` and ``date``; several rows of a day count as
    one, with the largest value per measure. A pair needs both values; the
    correlation is null where either side is the same in all pairs.
    """
    days = measures.where(F.col("region").isNotNull() & F.col("date").isNotNull()) \
        .groupBy(F.col("region").alias("department"), "date").agg(*[F.max(c).alias(c) for c in cols])
    ahead = days.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag)))) \
        .withColumn("date", F.date_add("date", F.col("lag")))
    pairs = ahead.join(panel.select("department", "date", "cases"), ["department", "date"]).select(
        "department", "lag", "cases", F.inline(F.array(*[
            F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in cols])))
    constant = (F.min("value") == F.max("value")) | (F.min("cases") == F.max("cases"))
    corr = F.try_divide(F.covar_pop("value", "cases"), F.stddev_pop("value") * F.stddev_pop("cases"))
    return pairs.where(F.col("value").isNotNull()).groupBy("department", "measure", "lag").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.when(~constant, F.greatest(F.least(corr, F.lit(1.0)), F.lit(-1.0))).alias("corr"))
