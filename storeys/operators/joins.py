"""Joins against sides whose size is bounded before the plan is built.

Broadcasting a side is only safe when its size is known not to grow past
what every executor can hold.  Callers pass a proven upper bound on the side's
rows (for instance the row count of the catalog table it is derived from,
which Parquet answers from metadata); beyond the limit the join shuffles and
the adaptive planner splits skewed partitions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side broadcast: narrow id/scope rows of ~150 bytes -> at most ~30 MB.
BROADCAST_ROWS = 200_000


def fits_broadcast(bound: int | None, limit: int = BROADCAST_ROWS) -> bool:
    """Whether a side with at most ``bound`` rows may be broadcast."""
    return bound is not None and bound <= limit


def join_bounded(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str,
                 bound: int | None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its bound allows."""
    side = F.broadcast(small) if fits_broadcast(bound, limit) else small
    return big.join(side, on, how)
