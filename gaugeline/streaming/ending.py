"""End-of-input signals for streaming queries over bounded input.

Spark closes a window only when later rows advance the watermark, so the final windows of a bounded input
would never close. Queries that buffer results therefore also read a signal folder, where the end of input
is marked by a sentinel row with a far-future event time.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.storage.locations import Location

# Epoch seconds in the year 4147.
FINAL_EVENT_TIME = 2**36
_END = "_end"


class EndOfInput:
    """A job's end-of-input signal. It is persisted, so a job interrupted while flushing can resume."""

    def __init__(self, folder: Location):
        self._signals = folder / "signals"
        self._flushed = folder / "flushed"
        self.is_awaited = False

    def is_sent(self) -> bool:
        return (self._signals / "end").exists()

    def send(self) -> None:
        (self._signals / "end").publish_json(FINAL_EVENT_TIME)

    def nudge(self) -> None:
        """Trigger an empty micro-batch so that Spark emits the windows closed by the previous batch."""
        (self._signals / f"nudge-{uuid.uuid4().hex}").publish_json(None)

    def add_to(
        self, df: DataFrame, time_col: str = _END, clock: bool = False
    ) -> DataFrame:
        """Union a stream with the end sentinel, a row that is null except for ``FINAL_EVENT_TIME`` in ``time_col``.

        With ``clock``, each ``nudge`` also adds a heartbeat row with the current timestamp.
        """
        self.is_awaited = True
        signals_df = df.sparkSession.readStream.text(self._signals.create().path)
        signal_time = F.timestamp_seconds(F.col("value").try_cast("bigint"))
        signal_time = (
            F.coalesce(signal_time, F.current_timestamp()) if clock else signal_time
        )
        return df.unionByName(
            signals_df.select(signal_time.alias(time_col)).dropna(),
            allowMissingColumns=True,
        )

    def take_from(self, batch_df: DataFrame) -> tuple[DataFrame, bool]:
        """Strip the ``add_to`` sentinel, expected as a micro-batch's last row, and report whether it was present."""
        has_sentinel = self.is_sent() and any(
            row[0] for row in batch_df.select(F.isnotnull(_END)).tail(1)
        )
        return batch_df.where(F.isnull(_END)).drop(_END), has_sentinel

    def mark_flushed(self) -> None:
        self._flushed.publish_json(True)

    def guard(self, df: DataFrame) -> DataFrame:
        """Fail on rows that arrive after the final flush instead of dropping them as late data."""
        if not self._flushed.exists():
            return df
        return df.where(
            F.raise_error(
                "this job's input has ended; send new rows to a new output"
            ).cast("boolean")
        )
