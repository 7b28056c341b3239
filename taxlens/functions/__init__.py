"""Column expressions shared by every job."""

from taxlens.functions.normalize import (
    capitalise,
    clean_text,
    day_after,
    is_number_text,
    is_valid_tin,
    normalize_product_code,
    normalize_tin,
    productivity,
    profitability,
    time_bucket,
    time_flag,
    to_ts,
    year_flag,
)

__all__ = [
    "capitalise",
    "clean_text",
    "day_after",
    "is_number_text",
    "is_valid_tin",
    "normalize_product_code",
    "normalize_tin",
    "productivity",
    "profitability",
    "time_bucket",
    "time_flag",
    "to_ts",
    "year_flag",
]
