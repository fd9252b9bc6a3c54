"""Column expressions shared by the operators: surrogate keys, dates and scores."""

from riskhouse.functions.keys import (
    NULL_KEY_TEXT,
    coordinate_text,
    exact_key,
    guarded_key,
    surrogate_key,
)
from riskhouse.functions.dates import days_in_month, is_calendar_date, partial_date, utc_date
from riskhouse.functions.signals import investment_signal, risk_score

__all__ = [
    "NULL_KEY_TEXT",
    "coordinate_text",
    "exact_key",
    "days_in_month",
    "guarded_key",
    "investment_signal",
    "is_calendar_date",
    "partial_date",
    "risk_score",
    "surrogate_key",
    "utc_date",
]
