"""Time-based holdout: train on offers published before a cutoff date and evaluate on the rest."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


class HoldoutMetrics(NamedTuple):
    """Model and baseline scores on the same holdout set. Both are None if the set is empty."""

    measure: str
    rows: int
    model: float | None
    baseline: float | None


def published_before(cutoff: str) -> Column:
    """Check whether the parsed `date_add` is before `cutoff` (`YYYY-MM-DD`). Undated offers yield false, not null."""
    return (col("date_add") < lit(cutoff).cast("timestamp_ntz")).eqNullSafe(True)
