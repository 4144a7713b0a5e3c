"""Column-level building blocks: text cleaning, numeric coercion, dates."""

from .dates import (
    month_start,
    parse_order_date,
    parse_registration_date,
    quarter_index,
    quarter_label,
)
from .numbers import (
    coerce_quantity,
    lenient_amount,
    line_revenue,
    line_revenue_amount,
    money_sum,
    percentage,
    rounded_ratio,
    repair_float_id,
    strict_long,
)
from .text import blank_to_null, fill_blank, fold_case, is_blank, status_label, swap_name_tokens, trim_text

__all__ = [
    "blank_to_null",
    "coerce_quantity",
    "fill_blank",
    "fold_case",
    "is_blank",
    "lenient_amount",
    "line_revenue",
    "line_revenue_amount",
    "money_sum",
    "month_start",
    "parse_order_date",
    "parse_registration_date",
    "percentage",
    "rounded_ratio",
    "quarter_index",
    "quarter_label",
    "repair_float_id",
    "status_label",
    "strict_long",
    "swap_name_tokens",
    "trim_text",
]
