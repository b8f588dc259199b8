"""Broadcast helpers for joining narrow ID tables to full-text tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS_SETTING = "spark.gaugeline.llm.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame, row_weight: int = 1) -> bool:
    """Check the row count against the session's broadcast limit. ``row_weight`` is the row size in ~32-byte units."""
    max_rows = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )
    return df.count() * row_weight <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is within the row limit. Otherwise the join shuffles."""
    return F.broadcast(df) if fits_broadcast(df) else df
