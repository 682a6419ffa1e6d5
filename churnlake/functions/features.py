"""Feature derivations as column expressions, and the service feature function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake import churn


def count_matching(cols: Sequence[str], value: str) -> Column:
    """How many of ``cols`` equal ``value`` exactly; NULL counts as no match."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).eqNullSafe(F.lit(value)).cast("int")
    return total.cast("int")


def delta_from_average(current: str, total: str, periods: str) -> Column:
    """``current - total / periods`` when ``periods > 0``, else 0.0."""
    return F.when(
        F.col(periods) > 0, F.col(current) - F.col(total) / F.col(periods)
    ).otherwise(F.lit(0.0))


def add_service_features(df: DataFrame) -> DataFrame:
    """Fill a missing total bill with 0.0 and add the two service features.

    ``NumOptionalServices`` counts the optional services taken and
    ``AvgPriceIncrease`` compares the current bill with the average bill so
    far. The fill comes first, so a missing total with positive tenure yields
    the monthly bill. Other columns pass through unchanged.
    """
    return df.fillna({churn.TOTAL_CHARGES: 0.0}).withColumns(
        {
            churn.NUM_OPTIONAL_SERVICES: count_matching(churn.OPTIONAL_SERVICES, churn.TRUE_TEXT),
            churn.AVG_PRICE_INCREASE: delta_from_average(
                churn.MONTHLY_CHARGES, churn.TOTAL_CHARGES, churn.TENURE
            ),
        }
    )


def service_features(df: DataFrame) -> DataFrame:
    """The service feature function over cleaned customer rows.

    Drops the demographic columns and the label, then applies
    :func:`add_service_features`. Takes the full export or its key and
    service columns alone.
    """
    dropped = set(churn.DEMOGRAPHICS + [churn.LABEL])
    kept = [c for c in df.columns if c not in dropped]
    return add_service_features(df.select(*kept))
