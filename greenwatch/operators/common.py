"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valued(c: Column | str) -> Column:
    """The value with NaN turned into NULL, so aggregates skip both."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_valued(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def quantile_name(q: float) -> str:
    return f"p{int(round(q * 100))}"
