"""Column expressions: text clean-up, recodes, date and number parsing, banding."""

from caseflow.functions.scalars import (
    AGE_BANDS,
    age_band,
    clean_text,
    grouped_number,
    nan_to_null,
    parse_date,
    recode,
    thousands_label,
)

__all__ = ["AGE_BANDS", "age_band", "clean_text", "grouped_number", "nan_to_null",
           "parse_date", "recode", "thousands_label"]
