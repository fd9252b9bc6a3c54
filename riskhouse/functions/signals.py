"""Business rules that label a country-year and score a forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE_HAVEN = "Safe Haven (Growth)"
HIGH_RISK = "High Risk (Bubble)"
NEUTRAL = "Neutral"


def investment_signal(
    total_attacks: Column | str,
    property_index: Column | str,
    calm_below: int = 5,
    violent_above: int = 50,
    index_above: float = 100.0,
) -> Column:
    """Label a country-year from its incident count and house-price index.

    Few incidents with a rising index is a safe haven, many incidents with a rising
    index a bubble; everything else, a NULL index included, is neutral.  All bounds
    are strict.
    """
    a = F.col(total_attacks) if isinstance(total_attacks, str) else total_attacks
    p = F.col(property_index) if isinstance(property_index, str) else property_index
    return (
        F.when((a < calm_below) & (p > index_above), F.lit(SAFE_HAVEN))
        .when((a > violent_above) & (p > index_above), F.lit(HIGH_RISK))
        .otherwise(F.lit(NEUTRAL))
    )


def risk_score(forecast: Column | str, alarm_above: float = 50.0, cap: float = 100.0) -> Column:
    """Score in [0, cap]: the forecast clamped, but ``cap`` once it exceeds ``alarm_above``.

    Rounded to two places; the comparison uses the unrounded forecast.  A
    missing forecast has no score.
    """
    p = F.col(forecast) if isinstance(forecast, str) else forecast
    clamped = F.least(F.greatest(p, F.lit(0.0)), F.lit(cap))
    return F.round(F.when(p > alarm_above, F.lit(cap)).when(p.isNotNull(), clamped), 2)
