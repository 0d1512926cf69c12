"""Column expressions shared by the jobs.

All of them are built from Spark's own functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: str | Column) -> Column:
    """Trim surrounding spaces and upper-case (Unicode-aware, accents kept).

    An empty result or the text ``NULL`` in any case becomes a real null.
    """
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when((c == F.lit("")) | (c == F.lit("NULL")), F.lit(None).cast("string")).otherwise(c)


def recode(col: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace the listed values; every other value, null included, passes through."""
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(lookup[c], c)


def parse_date(col: str | Column, formats: Sequence[str] = ("d/M/yyyy",)) -> Column:
    """Parse date text with the first format that fits; null when none does.

    Single-letter day and month patterns accept padded and unpadded text.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = [F.try_to_date(c, f) for f in formats]
    return F.coalesce(*parsed) if len(parsed) > 1 else parsed[0]


def grouped_number(col: str | Column) -> Column:
    """Read number text with comma thousands separators as a double.

    Every comma is removed before the cast, so ``1,234`` is 1234.0. Text that
    is not a number gives null instead of an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, ",", "").try_cast("double")


def nan_to_null(col: str | Column) -> Column:
    """Turn floating-point NaN into null, the library's single missing marker."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


# Lower bounds of the age bands and the name of each band: [0,20) ... [80,100), 100 and over.
AGE_BANDS = (
    (0, "age_0_19"),
    (20, "age_20_39"),
    (40, "age_40_59"),
    (60, "age_60_79"),
    (80, "age_80_99"),
    (100, "age_100_plus"),
)


def age_band(col: str | Column, bands: Sequence[tuple[int, str]] = AGE_BANDS) -> Column:
    """Name of the left-closed band an age falls in; the last band is open above.

    Null or ages below the first cut point belong to no band.
    """
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for lower, name in reversed(bands):
        cond = c >= F.lit(lower)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def thousands_label(col: str | Column) -> Column:
    """Integer formatted with comma thousands separators and no decimals."""
    c = F.col(col) if isinstance(col, str) else col
    return F.format_number(c, 0)
