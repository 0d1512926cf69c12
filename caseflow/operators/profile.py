"""Profiling and scaling of day-level feature tables.

These operators work on tables with one row per day (and series), whose size
is set by the calendar, not by the number of cases. Statistics are computed
as grouped aggregates over a long (key, variable, value) form, so the
variables are spread over tasks, and are joined back to the rows instead of
being collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions import nan_to_null


def long_form(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
              variable: str = "variable", value: str = "value") -> DataFrame:
    """One row per id and column, values as double; nulls are kept as null rows."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), variable, value)


def missing_flags(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """``(column_name, name)``: whether each column holds any null or NaN.

    One aggregate over the table, unpivoted to one row per column.
    """
    flags = df.select(*[F.bool_or(missing_expr(df, c)).alias(c) for c in cols])
    return flags.unpivot([], list(cols), "column_name", name)


def missing_expr(df: DataFrame, col: str):
    c = F.col(col)
    dtype = df.schema[col].dataType.typeName()
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def describe(df: DataFrame, cols: Sequence[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per column.

    Quartiles interpolate linearly between order statistics (1, 2, 3, 10
    give 1.75, 2.5, 4.75). With ``exact=False`` they come from
    ``percentile_approx``, which keeps a bounded sketch per column for very
    long tables.
    """
    long = long_form(df, [], cols, "column_name", "value").where(F.col("value").isNotNull())
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    q = F.percentile("value", probs) if exact else \
        F.percentile_approx("value", probs, 10000).cast("array<double>")
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        q.alias("q"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max")


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair of ``cols``, strict lower triangle.

    For each pair ``(row_var, col_var)`` with ``row_var`` later in ``cols``:
    sample covariance over the rows where both are present divided by the
    product of the sample deviations over the same rows; null when a
    deviation is 0 or fewer than two rows have both.

    Each row emits one ``(row_var, col_var, x, y)`` record per pair through
    ``inline``; covariance and deviations are grouped aggregates per pair
    over the records where both values are present. Their partial aggregates
    run before the shuffle, so at most one record per pair and task crosses the network,
    however long the table.
    """
    pairs = [(cols[i], cols[j]) for i in range(len(cols)) for j in range(i)]
    records = F.inline(F.array(*[
        F.struct(F.lit(a).alias("row_var"), F.lit(b).alias("col_var"),
                 F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs]))
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    stats = df.select(records).groupBy("row_var", "col_var").agg(
        F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias("corr"))
    names = df.sparkSession.createDataFrame(pairs, "row_var string, col_var string")
    return names.join(stats, ["row_var", "col_var"], "left") \
        .select("row_var", "col_var", F.col("corr").cast("double").alias("corr"))


def quartile_stats(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Median and inter-quartile range per key, by linear interpolation."""
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return long.groupBy(*keys).agg(q.alias("q")).select(
        *keys, F.col("q")[1].alias("centre"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"))


def robust_scale(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                 feature: str = "feature", value: str = "scaled") -> DataFrame:
    """Long table of ``(x - median) / (q75 - q25)`` per id and column.

    A zero inter-quartile range divides by 1. The per-column statistics are
    a small table joined back by column name.
    """
    long = long_form(df, ids, cols, feature, "x")
    stats = quartile_stats(long, [feature], "x")
    scale = F.when(F.col("iqr") == 0, F.lit(1.0)).otherwise(F.col("iqr"))
    return long.join(stats, feature).select(
        *ids, feature, ((F.col("x") - F.col("centre")) / scale).alias(value))


def standard_stats(long: DataFrame, keys: Sequence[str], value: str = "x") -> DataFrame:
    """Mean and population deviation per key over non-null values; 0 deviation becomes 1."""
    return long.groupBy(*keys).agg(
        F.avg(value).alias("centre"), F.stddev_pop(value).alias("sd")).select(
        *keys, "centre",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def standard_scale(df: DataFrame, ids: Sequence[str], cols: Sequence[str],
                   by: Sequence[str] = (), column: str = "column_name") -> DataFrame:
    """Long table of standardised values with the statistics to undo them.

    Per ``by`` key and column: ``value = (x - centre) / scale`` with the
    mean and population deviation (1 when it is 0); null stays null.
    """
    long = long_form(df, [*by, *ids], cols, column, "x")
    keys = [*by, column]
    stats = standard_stats(long, keys).withColumnsRenamed({k: f"_stat_{k}" for k in keys})
    cond = [long[k].eqNullSafe(stats[f"_stat_{k}"]) for k in keys]
    joined = long.join(stats, cond)
    return joined.select(*[long[k] for k in by], *[long[i] for i in ids], long[column],
                         ((F.col("x") - F.col("centre")) / F.col("scale")).alias("value"),
                         "centre", "scale")


def inverse_scale(value, centre, scale):
    """Undo standardisation: ``value * scale + centre``."""
    return value * scale + centre


def fill_leading(df: DataFrame, cols: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace remaining nulls and NaN in ``cols`` by ``value``."""
    return df.withColumns({c: F.coalesce(nan_to_null(c), F.lit(value)) for c in cols})


def robust_scale_wide(df: DataFrame, ids: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``ids`` and each of ``cols`` scaled by median and inter-quartile range, in wide form.

    The per-column statistics (two numbers per column) are computed as one
    grouped aggregate and applied as literals, so the rows are scaled in a
    single projection.
    """
    stats = {r["feature"]: (r["centre"], r["iqr"])
             for r in quartile_stats(long_form(df, [], cols, "feature", "x"),
                                     ["feature"], "x").collect()}

    def scaled(c: str):
        centre, iqr = stats[c]
        return (F.col(c).cast("double") - F.lit(centre)) / F.lit(iqr if iqr else 1.0)

    return df.select(*ids, *[scaled(c).alias(c) for c in cols])
