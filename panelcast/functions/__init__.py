"""Column expressions shared by the jobs.  All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from panelcast.functions.parsing import (
    condition_label,
    decimal_or_null,
    integral_or_null,
    normalize_entity,
    strip_whitespace,
    week_number,
)
from panelcast.functions.measures import (
    ACRE_TO_HA,
    BU_ACRE_TO_T_HA,
    bucket_of,
    condition_index,
    mean_of_present,
)

__all__ = [
    "ACRE_TO_HA",
    "BU_ACRE_TO_T_HA",
    "bucket_of",
    "condition_index",
    "condition_label",
    "decimal_or_null",
    "integral_or_null",
    "mean_of_present",
    "normalize_entity",
    "strip_whitespace",
    "week_number",
]
