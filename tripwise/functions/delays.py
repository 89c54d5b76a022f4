"""Delay categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Category labels and their upper bounds in minutes, in order.
ON_TIME, SHORT_DELAY, MEDIUM_DELAY, LONG_DELAY = "On Time", "Short Delay", "Medium Delay", "Long Delay"
CATEGORIES = (ON_TIME, SHORT_DELAY, MEDIUM_DELAY, LONG_DELAY)


def delay_category(c: Column | str, mode: str = "corrected") -> Column:
    """<= 0 On Time, <= 10 Short Delay, <= 20 Medium Delay, above Long Delay.

    A null delay has no category in ``corrected`` mode; the legacy job's chain of
    ``when`` calls fell through to ``Long Delay`` for it, which ``as_coded`` keeps.
    """
    d = F.col(c) if isinstance(c, str) else c
    chain = F.when(d <= 0, ON_TIME).when(d <= 10, SHORT_DELAY).when(d <= 20, MEDIUM_DELAY)
    if mode == "as_coded":
        return chain.otherwise(LONG_DELAY)
    return F.when(d.isNull(), F.lit(None).cast("string")).otherwise(chain.otherwise(LONG_DELAY))
