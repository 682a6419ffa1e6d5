"""Cleaning rules as column expressions.

Each function returns a ``Column`` so that a whole cleaning step is one
projection that stays inside whole-stage code generation. Text comparisons
are exact: case, spaces and Unicode spaces matter.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag_to_boolean(c: str | Column, true_value: int = 1) -> Column:
    """``true_value`` is true, any other number false, NULL stays NULL."""
    return _col(c) == F.lit(true_value)


def text_to_boolean(c: str | Column, true_value: str = "Yes") -> Column:
    """Exactly ``true_value`` is true, other text false, NULL stays NULL."""
    return _col(c) == F.lit(true_value)


def label_encode(c: str | Column, positive: str = "Yes") -> Column:
    """``positive`` is 1; everything else, NULL included, is 0."""
    return F.when(_col(c) == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def category_to_number(c: str | Column, mapping: Mapping[str, int]) -> Column:
    """Map exact text values to numbers; anything else becomes NULL."""
    expr = None
    for text, number in mapping.items():
        cond = _col(c) == F.lit(text)
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def parse_decimal(c: str | Column) -> Column:
    """Parse decimal text after trimming surrounding ASCII spaces.

    Empty, blank or malformed text (thousand separators, ``n/a``, ``NaN``)
    becomes NULL instead of raising.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast("double"))


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that aggregates skip it."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def blank_text(c: str | Column) -> Column:
    """True for text that is empty or only spaces, tabs or no-break spaces."""
    return _col(c).rlike(r"^[ \t\u00a0]*\z")
