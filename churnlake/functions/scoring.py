"""Closed-form scoring expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_score(
    intercept: float,
    weights: Mapping[str, float],
    indicators: Mapping[tuple[str, str], float] | None = None,
) -> Column:
    """``1 / (1 + exp(-(b + sum w_i x_i + sum v_j [c_j = t_j])))``.

    A NULL in any weighted column makes the score NULL; an indicator is 1
    only when its column equals its text exactly (NULL gives 0).
    """
    margin = F.lit(float(intercept))
    for col, w in weights.items():
        margin = margin + F.lit(float(w)) * F.col(col)
    for (col, text), w in (indicators or {}).items():
        margin = margin + F.when(F.col(col) == F.lit(text), F.lit(float(w))).otherwise(F.lit(0.0))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def hard_prediction(probability: str | Column, threshold: float = 0.5) -> Column:
    """1 when the probability is above ``threshold``, 0 when not, NULL stays NULL."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return (p > F.lit(threshold)).cast("int")
