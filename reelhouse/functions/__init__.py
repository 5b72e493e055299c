"""Column expressions shared by the pipelines (all JVM-side built-ins)."""

from reelhouse.functions.columns import (
    as_int32,
    as_number,
    create_date,
    full_name,
    is_number_text,
    is_whole_int32_text,
    mean_2dp,
    strict_date,
)

__all__ = [
    "as_int32",
    "as_number",
    "create_date",
    "full_name",
    "is_number_text",
    "is_whole_int32_text",
    "mean_2dp",
    "strict_date",
]
