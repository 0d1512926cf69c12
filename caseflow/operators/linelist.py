"""Line-list operators: cleaning, lifecycle events and daily counts.

The line list is the only table that grows with the data. Everything here is
a projection or an aggregate with map-side partial aggregation, so a hot
department or day never lands in one task: partial sums are combined per
partition before the shuffle, and what crosses the network is at most one row
per (key, day) per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions import clean_text, recode

TEXT_COLUMNS = ("sex", "department", "municipality", "care_location", "recovery_type",
                "contagion_source", "condition")

# Lifecycle status labels.
DECEASED, RECOVERED, ACTIVE = "FALLECIDO", "RECUPERADO", "ACTIVO"

# Event kinds: a diagnosis, a recovery and a death, each counted on its own date column.
CASES, RECOVERIES, DEATHS = "CASES", "RECOVERIES", "DEATHS"

# Marker row kind that records a key value without counting anything.
KEY = "KEY"

CLEAN_COLUMNS = ("case_id", "diagnosed_on", "died_on", "recovered_on", "age") + TEXT_COLUMNS + (
    "status", "is_deceased", "is_recovered", "is_active", "one")


def lifecycle_status(died_on: Column, recovered_on: Column) -> Column:
    """Deceased when a death date exists, else recovered when a recovery date exists, else active."""
    return (F.when(died_on.isNotNull(), F.lit(DECEASED))
            .when(recovered_on.isNotNull(), F.lit(RECOVERED))
            .otherwise(F.lit(ACTIVE)))


def number_copies(raw: DataFrame) -> DataFrame:
    """The case reports with ``copy``: 1 for a report's first copy, then 2, 3 and so on.

    Reports of one case number meet in a task and are told apart by a 64-bit
    hash of all their columns, missing values included. Columns that a consumer
    does not read are therefore dropped before the shuffle. Copies are found by
    sorting, which spills, and only after the shuffle: no task holds all the
    rows of a large file.
    """
    whole = F.xxhash64(*[F.col(c).isNull() for c in raw.columns], *raw.columns)
    same = Window.partitionBy("case_id", "row_hash").orderBy("row_hash")
    return raw.withColumn("row_hash", whole).repartition("case_id") \
        .withColumn("copy", F.row_number().over(same)).drop("row_hash")


def distinct_reports(raw: DataFrame) -> DataFrame:
    """The case reports without exact repeats."""
    return number_copies(raw).where("copy = 1").drop("copy")


def clean_line_list(raw: DataFrame, recodes: Mapping[str, str] | None = None,
                    dedupe: bool = True) -> DataFrame:
    """Clean raw case reports into the case table.

    Exact repeated rows count once (rows that share a case number but differ
    anywhere are all kept). Text columns are trimmed and upper-cased, empty
    text and the word ``null`` become null, and ``recodes`` folds district
    values into their department. Each case gets a status, one 0/1 flag per
    status and a constant 1. Dates and ages pass through unchanged.

    The de-duplication is the only shuffle of the line list, and Catalyst
    prunes it and every later step to the columns their consumer needs.
    """
    df = distinct_reports(raw) if dedupe else raw
    text = {c: clean_text(c) for c in TEXT_COLUMNS}
    text["department"] = recode(text["department"], recodes or {})
    status = lifecycle_status(F.col("died_on"), F.col("recovered_on"))
    return df.select(
        "case_id", "diagnosed_on", "died_on", "recovered_on", "age",
        *[text[c].alias(c) for c in TEXT_COLUMNS],
        status.alias("status"),
    ).select(
        *[F.col(c) for c in CLEAN_COLUMNS[:-4]],
        (F.col("status") == DECEASED).cast("int").alias("is_deceased"),
        (F.col("status") == RECOVERED).cast("int").alias("is_recovered"),
        (F.col("status") == ACTIVE).cast("int").alias("is_active"),
        F.lit(1).alias("one"),
    )


def lifecycle_events(cases: DataFrame, by: Sequence[str] = (), end: str | None = None,
                     with_keys: bool = False) -> DataFrame:
    """One row per (case, event kind) with a date: ``(*by, kind, date, v)``.

    A diagnosis counts 1 on ``diagnosed_on``; a recovery counts the
    recovered flag on ``recovered_on``; a death counts the deceased flag on
    ``died_on``. So a case that both recovered and died adds a recovery row
    worth 0. Rows without a date, or after ``end``, are left out.

    With ``with_keys`` every case also emits one ``KEY`` row with a null
    date, so that an aggregate of these rows carries, beside the daily
    counts, one null-dated row for every key value seen in ``cases``.

    The events come from one scan through ``inline``; the rows are never
    materialised, they feed the partial aggregate directly.
    """
    kinds = [
        F.struct(F.lit(CASES).alias("kind"), F.col("diagnosed_on").alias("date"),
                 F.lit(1).alias("v")),
        F.struct(F.lit(RECOVERIES).alias("kind"), F.col("recovered_on").alias("date"),
                 F.col("is_recovered").alias("v")),
        F.struct(F.lit(DEATHS).alias("kind"), F.col("died_on").alias("date"),
                 F.col("is_deceased").alias("v")),
    ]
    if with_keys:
        kinds.append(F.struct(F.lit(KEY).alias("kind"), F.lit(None).cast("date").alias("date"),
                              F.lit(0).alias("v")))
    dated = F.col("date").isNotNull()
    if end is not None:
        dated = dated & (F.col("date") <= F.lit(end).cast("date"))
    keep = (dated | (F.col("kind") == KEY)) if with_keys else dated
    return cases.select(*by, F.inline(F.array(*kinds))).where(keep)


def daily_flows(cases: DataFrame, by: Sequence[str] = (), end: str | None = None) -> DataFrame:
    """Counts per ``(*by, kind, date)``: ``n`` is the sum of the event values.

    A (kind, date) appears when at least one case has that date in that
    kind's column, even if the sum is 0. A null key is a group of its own.
    """
    return (lifecycle_events(cases, by, end)
            .groupBy(*by, "kind", "date")
            .agg(F.sum("v").cast("long").alias("n")))


def daily_counts(cases: DataFrame, by: Sequence[str] = (), end: str | None = None,
                 with_keys: bool = False) -> DataFrame:
    """Wide daily counts per ``(*by, date)`` over every date with any event.

    ``cases``, ``recoveries`` and ``deaths`` are null when no case has that
    date in the kind's column, and 0 when cases have it but none counts (a
    recovery date on a case that died). With ``with_keys`` there is also one
    row with a null date (and null counts) per key value seen in ``cases``.
    """
    def kind_sum(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("v"))).cast("long")

    return (lifecycle_events(cases, by, end, with_keys)
            .groupBy(*by, "date")
            .agg(kind_sum(CASES).alias("cases"),
                 kind_sum(RECOVERIES).alias("recoveries"),
                 kind_sum(DEATHS).alias("deaths")))


def net_inflow(cases: Column, recoveries: Column, deaths: Column) -> Column:
    """Cases opened minus cases closed, missing terms counted as 0."""
    return (F.coalesce(cases, F.lit(0)) - F.coalesce(recoveries, F.lit(0))
            - F.coalesce(deaths, F.lit(0)))


def running_balance(df: DataFrame, value: Column, order: str = "date",
                    by: Sequence[str] = (), name: str = "active") -> DataFrame:
    """Add the running sum of ``value`` in ``order`` within ``by``; it never restarts.

    The frame is one row per day and key, so a window partition holds at
    most one row per calendar day.
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w).cast("long"))


def daily_panel(cases: DataFrame, end: str | None = None, by: Sequence[str] = (),
                with_active: bool = True) -> DataFrame:
    """Per diagnosis day (and key): cases opened, recovered and died that day, and active.

    The spine is the distinct diagnosis dates. Recoveries and deaths on days
    without a diagnosis are left out. ``active`` is the running sum of
    ``cases - recoveries - deaths`` over the spine.
    """
    counts = daily_counts(cases, by, end).where(F.col("cases").isNotNull())
    cols = [*by, "date", "cases", "recoveries", "deaths"]
    if not with_active:
        return counts.select(*cols)
    net = net_inflow(F.col("cases"), F.col("recoveries"), F.col("deaths"))
    return running_balance(counts, net, by=by).select(*cols, "active")
