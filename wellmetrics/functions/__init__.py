"""Column expressions used by the operators. Everything here stays inside the JVM."""

from wellmetrics.functions.expressions import (
    DATE_PATTERNS,
    col,
    finite,
    finite_or_null,
    is_floating,
    is_numeric,
    month_label,
    parse_date_text,
    parse_decimal_text,
    period_end,
    quote,
    rint_round,
    student_t_p_value,
    whole_days_between,
)

__all__ = [
    "DATE_PATTERNS",
    "col",
    "finite",
    "finite_or_null",
    "is_floating",
    "is_numeric",
    "month_label",
    "parse_date_text",
    "parse_decimal_text",
    "period_end",
    "quote",
    "rint_round",
    "student_t_p_value",
    "whole_days_between",
]
