"""Streaming job input: a streaming DataFrame and metadata about its ordering.

Windows close based on the arrival-time clock. For a live feed, this is the maximum ``arrived_at``
read so far, or the wall clock when the source is idle. For a replay, it is the earliest arrival
time in the unread data.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tickloom.functions.clock import from_instant, to_instant

# Columns that a job uses to advance its clock.
CLOCK_COLUMNS = ("arrived_at", "wall_clock", "origin")


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with an ``arrived_at`` column.

    Attributes:
        rows: The streaming DataFrame.
        max_disorder: Maximum number of minutes by which a live row's arrival time is expected to
            lag behind those of earlier batches.
        bounded: Whether a job stops after reading the available data instead of waiting for more.
        backlog: For a replay, the earliest arrival time (epoch minutes) in each unread split of
            the table. The ``origin`` column identifies the split that a row belongs to.
    """

    rows: DataFrame
    max_disorder: int = 1
    bounded: bool = False
    backlog: Mapping[int, int] | None = None

    def with_heartbeat(self) -> "Feed":
        """Return this live feed plus one heartbeat row per second, with only ``wall_clock`` set.

        Heartbeats are excluded from results. They let windows close while the source is idle.
        """
        heartbeat_df = (
            self.rows.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        heartbeat_df = heartbeat_df.select(
            from_instant(col("timestamp")).alias("wall_clock")
        )
        return replace(
            self, rows=self.rows.unionByName(heartbeat_df, allowMissingColumns=True)
        )

    def clocked(self) -> DataFrame:
        """Return the rows with all ``CLOCK_COLUMNS``, adding missing ones as nulls."""
        column_types = {"wall_clock": "timestamp_ntz", "origin": "bigint"}
        missing = column_types.keys() - set(self.rows.columns)
        return self.rows.withColumns(
            {name: lit(None).cast(column_types[name]) for name in missing}
        )

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Add the arrival time to ``df`` as a ``clock`` column for Spark's stateful operators.

        Only live feeds get a watermark, because replayed files may be read in any order.
        """
        clock_df = df.withColumn("clock", to_instant(col("arrived_at")))
        if self.backlog is not None:
            return clock_df
        return clock_df.withWatermark("clock", f"{self.max_disorder} minutes")
