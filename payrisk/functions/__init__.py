"""Column expressions shared by the operators (all built-in Spark functions)."""

from payrisk.functions.scalars import (
    amount_log1p,
    clean_double,
    epoch_micros,
    flag_at,
    hours_between,
    local_calendar,
    safe_divide,
    split_label,
)

__all__ = [
    "amount_log1p",
    "clean_double",
    "epoch_micros",
    "flag_at",
    "hours_between",
    "local_calendar",
    "safe_divide",
    "split_label",
]
