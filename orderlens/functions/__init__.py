"""Column expressions shared by the analyses."""

from orderlens.functions.dates import day_gap, days_between, month_index, month_start, seconds_between
from orderlens.functions.money import net_amount, ratio
from orderlens.functions.text import normal_form, normal_form_text

__all__ = [
    "day_gap",
    "days_between",
    "month_index",
    "month_start",
    "seconds_between",
    "net_amount",
    "ratio",
    "normal_form",
    "normal_form_text",
]
