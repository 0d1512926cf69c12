"""Splits, folds, error metrics and candidate ranking for model selection.

All of these run on day-level tables (one row per day and series). Ordering
windows are over those rows only, never over the raw line list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_split(df: DataFrame, date: str, train_end: str, test_start: str, test_end: str,
               name: str = "split") -> DataFrame:
    """Tag rows ``train`` (date <= train_end) or ``test`` (test_start..test_end); drop the rest."""
    d = F.col(date)
    tag = (F.when(d <= F.lit(train_end).cast("date"), F.lit("train"))
           .when(d.between(F.lit(test_start).cast("date"), F.lit(test_end).cast("date")),
                 F.lit("test")))
    return df.withColumn(name, tag).where(F.col(name).isNotNull())


def contiguous_folds(df: DataFrame, order: str, k: int, by: Sequence[str] = (),
                     name: str = "fold") -> DataFrame:
    """Assign rows in ``order`` to ``k`` consecutive folds numbered 0..k-1.

    With n rows the first n mod k folds hold one extra row, which is what
    ``ntile`` produces.
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(order)
    return df.withColumn(name, (F.ntile(k).over(w) - 1).cast("int"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: Sequence[str] = ()) -> DataFrame:
    """Mean absolute error and R squared per ``by`` group.

    Rows missing the label or the prediction are left out. R squared is
    1 - SSE / SST, with SST from the population variance of the labels; it
    is null when the labels are constant.
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    stats = df.where(y.isNotNull() & p.isNotNull()).groupBy(*by).agg(
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        (F.var_pop(y) * F.count(F.lit(1))).alias("sst"))
    sst = F.when(F.col("sst") > 0, F.col("sst"))
    return stats.select(*by, "mae", (F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def param_string(params: Mapping[str, object]) -> str:
    """``name=value`` pairs sorted by name and joined by ``;``."""
    return ";".join(f"{k}={params[k]}" for k in sorted(params))


def rank_candidates(scores: DataFrame, key: str = "params", score: str = "score") -> DataFrame:
    """Mean and population deviation of each candidate's fold scores, ranked.

    ``rank`` is 1 + the number of candidates with a larger mean, so ties
    share a rank.
    """
    per = scores.groupBy(key).agg(F.avg(score).alias("mean_score"),
                                  F.stddev_pop(score).alias("std_score"))
    return per.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("mean_score"))).cast("int"))


def top_candidates(ranked: DataFrame, n_top: int = 5) -> DataFrame:
    """Candidates whose rank is at most ``n_top``, ties kept."""
    return ranked.where(F.col("rank") <= n_top)


def abs_error(label: str = "label", prediction: str = "prediction") -> Column:
    return F.abs(F.col(label).cast("double") - F.col(prediction))
