"""Choosing how to join a side that is usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 200_000
"""Rows, of some hundred bytes each, that may be copied to every executor."""


def is_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether a join side is counted to be small enough to be copied to every executor."""
    return side.count() <= rows


def if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A join side to be copied to every executor if it is counted to be small, else left to a shuffled join."""
    return F.broadcast(side) if is_small(side, rows) else side
