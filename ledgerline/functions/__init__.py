"""Column expressions: text matching, exact money, dates and hierarchy paths."""

from ledgerline.functions.expressions import (
    ci_contains,
    ci_endswith,
    ci_startswith,
    code_number,
    exact_line_amount,
    format_date_mdy,
    format_date_ymd,
    midnight,
    path_ancestor,
    path_depth,
    truncating_average,
)

__all__ = [
    "ci_contains",
    "ci_endswith",
    "ci_startswith",
    "code_number",
    "exact_line_amount",
    "format_date_mdy",
    "format_date_ymd",
    "midnight",
    "path_ancestor",
    "path_depth",
    "truncating_average",
]
